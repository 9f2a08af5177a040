WITH versions AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY
                snapshot_period, pillar, customer, category_code, bag_size, species, product_type,
                target_period
            ORDER BY insert_time DESC NULLS LAST, gsv DESC NULLS LAST
        ) AS age
    FROM ({operators/fates})
    WHERE fate IN ('split', 'priced', 'passed')
)
SELECT
    snapshot_period,
    pillar,
    count(*) FILTER (age = 1) AS lines,
    count(*) FILTER (age > 1) AS superseded_rows,
    coalesce(sum(gsv) FILTER (age = 1), 0) AS current_gsv,
    coalesce(sum(gsv) FILTER (age > 1), 0) AS superseded_gsv,
    if(current_gsv > 0, CAST(superseded_gsv AS DOUBLE) / current_gsv, NULL) AS overstatement
FROM versions
GROUP BY snapshot_period, pillar
HAVING superseded_rows > 0
