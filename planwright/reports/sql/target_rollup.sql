SELECT
    snapshot_period,
    target_period,
    CAST(3 - grouping(pillar) - grouping(customer) - grouping(category_code) AS INT) AS depth,
    pillar,
    customer,
    category_code,
    count(*) AS row_count,
    sum(gsv) AS gsv,
    sum(volume) AS volume,
    count(*) - count(volume) AS rows_without_volume
FROM target_integrated
GROUP BY snapshot_period, target_period, ROLLUP (pillar, customer, category_code)
