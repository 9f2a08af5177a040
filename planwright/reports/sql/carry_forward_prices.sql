WITH needed AS (
    SELECT DISTINCT customer, category_code, fiscal_year, period
    FROM ({operators/fates})
    WHERE fate IN ('split', 'priced') AND category_code IS NOT NULL AND fiscal_year IS NOT NULL
        AND regexp_full_match(period, 'P(0[1-9]|1[0-3])')
),
listed AS (FROM product_price WHERE price > 0 AND regexp_full_match(period, 'P(0[1-9]|1[0-3])'))
SELECT n.*, p.price, p.fiscal_year AS source_year, p.period AS source_period
FROM needed n
LEFT JOIN listed p
    ON p.customer = n.customer AND p.category_code = n.category_code
    AND (p.fiscal_year < n.fiscal_year OR p.fiscal_year = n.fiscal_year AND p.period <= n.period)
QUALIFY row_number() OVER (
    PARTITION BY n.customer, n.category_code, n.fiscal_year, n.period
    ORDER BY p.fiscal_year DESC, p.period DESC, p.price DESC
) = 1
