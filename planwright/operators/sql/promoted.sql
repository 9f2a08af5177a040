-- The promotion of every landed line, with the fate of the line that each row came from.
WITH lines AS ({operators/fates}),
priced AS (
    SELECT lines.*, price, CAST(gsv AS DOUBLE) / CAST(nullif(price, 0) AS DOUBLE) AS units
    FROM lines
    LEFT JOIN product_price USING (customer, category_code, fiscal_year, period)
),
shared AS (
    SELECT keyed.*, share
    FROM (
        SELECT *, period || 'Y' || CAST(fiscal_year AS VARCHAR)[3:4] AS share_period
        FROM priced
        WHERE fate = 'split'
    ) keyed
    LEFT JOIN customer_share USING (customer, snapshot_period, share_period)
),
portions AS (
    SELECT *, 1 AS portion FROM priced WHERE fate = 'priced'
    UNION ALL BY NAME
    SELECT *, share AS portion FROM shared
    UNION ALL BY NAME
    SELECT * REPLACE ('VET_EVET 100%' AS customer), 1 - share AS portion FROM shared
)
SELECT * EXCLUDE (price, units, portion, share_period, share) REPLACE (
    CAST(CAST(gsv AS DECIMAL(20, 2)) * portion AS DECIMAL(25, 6)) AS gsv,
    if(price = 0, 0, units * CAST(portion AS DOUBLE)) AS volume
)
FROM portions
UNION ALL BY NAME
SELECT * FROM lines WHERE fate = 'passed'
