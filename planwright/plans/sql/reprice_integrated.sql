-- The integrated table with volumes restated wherever a key has exactly one price.
WITH agreed AS (
    SELECT customer, category_code, fiscal_year, period, max(price) AS price
    FROM product_price
    GROUP BY ALL
    HAVING count(DISTINCT price) = 1
)
SELECT t.* REPLACE (
    CASE
        WHEN p.price IS NULL THEN t.volume
        WHEN p.price = 0 THEN 0
        ELSE CAST(t.gsv AS DOUBLE) / CAST(p.price AS DOUBLE)
    END AS volume
)
FROM target_integrated t
LEFT JOIN agreed p
    ON p.customer = if(t.customer = 'VET_EVET 100%', 'VET_EVET', t.customer)
    AND p.category_code = t.category_code AND p.fiscal_year = t.fiscal_year AND p.period = t.period
    AND (t.product_type IN ('sellable', 'fg') OR t.customer IN ('VET_EVET', 'VET_EVET 100%'))
