WITH needed AS (
    SELECT
        customer, category_code, fiscal_year, period,
        count(*) AS target_rows, coalesce(sum(gsv), 0) AS gsv
    FROM ({operators/fates})
    WHERE fate IN ('split', 'priced')
    GROUP BY ALL
)
SELECT
    customer,
    category_code,
    fiscal_year,
    period,
    CASE
        WHEN count(p.customer) = 0 THEN 'missing'
        WHEN count(p.customer) > 1 THEN 'repeated'
        WHEN min(price) IS NULL THEN 'null_price'
        WHEN min(price) = 0 THEN 'zero'
        WHEN min(price) < 0 THEN 'negative'
    END AS problem,
    count(p.customer) AS price_rows,
    target_rows,
    gsv
FROM needed LEFT JOIN product_price p USING (customer, category_code, fiscal_year, period)
GROUP BY customer, category_code, fiscal_year, period, target_rows, gsv
HAVING problem IS NOT NULL
