WITH pooled AS (
    SELECT 'pillar' AS domain, pillar AS spelling FROM target_landing
    UNION ALL SELECT 'pillar', account FROM account_mapping
    UNION ALL SELECT 'pillar', account FROM action_log
    UNION ALL SELECT 'customer', customer FROM target_landing
    UNION ALL SELECT 'customer', customer FROM product_price
),
counted AS (
    SELECT domain, spelling, lower(trim(spelling, ' ')) AS folded, count(*) AS row_count
    FROM pooled
    WHERE spelling IS NOT NULL
    GROUP BY ALL
)
SELECT *, first_value(spelling) OVER (kind ORDER BY row_count DESC, spelling) AS preferred
FROM counted
WINDOW kind AS (PARTITION BY domain, folded)
QUALIFY count(*) OVER kind > 1
