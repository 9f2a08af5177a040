-- The integrated table after promoting every landed slice, with all text compared in lower case.
WITH lines AS (
    SELECT *, lower(customer) = 'vet_evet' AS split
    FROM target_landing
    WHERE pillar IS NOT NULL AND customer IS NOT NULL AND lower(target_period) > lower(snapshot_period)
),
priced AS (
    SELECT l.*, price
    FROM lines l
    LEFT JOIN product_price p
        ON lower(l.customer) = lower(p.customer) AND lower(l.category_code) = lower(p.category_code)
        AND l.fiscal_year = p.fiscal_year AND lower(l.period) = lower(p.period)
    WHERE split OR lower(product_type) IN ('sellable', 'fg')
),
shared AS (
    SELECT l.*, share
    FROM priced l
    LEFT JOIN customer_share s
        ON lower(l.customer) = lower(s.customer)
        AND lower(l.snapshot_period) = lower(s.snapshot_period)
        AND lower(period || 'Y' || CAST(fiscal_year AS VARCHAR)[3:4]) = lower(share_period)
    WHERE split
),
portions AS (
    SELECT *, 1 AS portion FROM priced WHERE NOT split
    UNION ALL BY NAME
    SELECT *, share AS portion FROM shared
    UNION ALL BY NAME
    SELECT * REPLACE ('VET_EVET 100%' AS customer), 1 - share AS portion FROM shared
)
SELECT i.*
FROM target_integrated i
ANTI JOIN target_landing l
    ON lower(i.pillar) = lower(l.pillar) AND lower(i.snapshot_period) = lower(l.snapshot_period)
UNION ALL BY NAME
SELECT * EXCLUDE (split, price, portion, share) REPLACE (
    CAST(CAST(gsv AS DECIMAL(20, 2)) * portion AS DECIMAL(25, 6)) AS gsv,
    if(price = 0, 0, gsv::DOUBLE / nullif(price, 0)::DOUBLE * portion::DOUBLE) AS volume
)
FROM portions
UNION ALL BY NAME
SELECT * EXCLUDE (split) FROM lines WHERE NOT split AND lower(product_type) = 'ancp'
