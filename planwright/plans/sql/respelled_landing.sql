-- The landing table with each promotion key in its declared spelling, or else its commonest.
WITH pooled AS (
    UNPIVOT (
        SELECT pillar, customer, category_code, product_type, period, target_period, snapshot_period
        FROM (FROM target_landing UNION ALL FROM target_integrated)
        UNION ALL BY NAME SELECT customer, category_code, period FROM product_price
        UNION ALL BY NAME SELECT customer, snapshot_period FROM customer_share
        UNION ALL BY NAME SELECT account AS pillar FROM account_mapping
        UNION ALL BY NAME SELECT account AS pillar FROM action_log
    ) ON COLUMNS(*) INTO NAME domain VALUE spelling
),
counted AS (
    SELECT domain, spelling, lower(trim(spelling, ' ')) AS folded, count(*) AS uses
    FROM pooled
    GROUP BY ALL
),
chosen AS (
    SELECT domain, spelling, CASE
        WHEN domain = 'pillar' AND folded IN ('vet', 'douyin')
            OR domain = 'customer' AND folded IN ('vet_evet', 'vet_evet 100%')
            OR domain LIKE '%period' AND folded ~ '[0-9]{4}p[0-9]{2}|p[0-9]{2}(y[0-9]{2})?'
            THEN upper(folded)
        WHEN domain = 'product_type' AND folded IN ('sellable', 'fg', 'ancp') THEN folded
        ELSE first_value(spelling) OVER (PARTITION BY domain, folded ORDER BY uses DESC, spelling)
    END AS preferred
    FROM counted
)
SELECT * REPLACE (
    (SELECT preferred FROM chosen WHERE domain = 'pillar' AND spelling = pillar)
        AS pillar,
    (SELECT preferred FROM chosen WHERE domain = 'customer' AND spelling = customer)
        AS customer,
    (SELECT preferred FROM chosen WHERE domain = 'category_code' AND spelling = category_code)
        AS category_code,
    (SELECT preferred FROM chosen WHERE domain = 'product_type' AND spelling = product_type)
        AS product_type,
    (SELECT preferred FROM chosen WHERE domain = 'period' AND spelling = period)
        AS period,
    (SELECT preferred FROM chosen WHERE domain = 'target_period' AND spelling = target_period)
        AS target_period,
    (SELECT preferred FROM chosen WHERE domain = 'snapshot_period' AND spelling = snapshot_period)
        AS snapshot_period
)
FROM target_landing
