-- The newest version of each target line, and how many versions landed.
SELECT
    snapshot_period, pillar, customer, category_code, bag_size, species, product_type,
    target_period, gsv, volume, insert_time, count(*) OVER line AS versions
FROM target_landing
WINDOW line AS (
    PARTITION BY
        snapshot_period, pillar, customer, category_code, bag_size, species, product_type,
        target_period
)
QUALIFY row_number() OVER (
    line ORDER BY insert_time DESC NULLS LAST, gsv DESC NULLS LAST, volume DESC NULLS LAST
) = 1
