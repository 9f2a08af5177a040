SELECT
    pillar,
    customer,
    CAST(target_period[1:4] AS INT) AS target_year,
    coalesce(sum(gsv) FILTER (target_no <= snapshot_no), 0) AS closed_gsv,
    coalesce(sum(gsv) FILTER (target_no > snapshot_no), 0) AS planned_gsv,
    coalesce(sum(gsv), 0) AS outlook_gsv,
    CAST(count(DISTINCT target_period) AS INT) AS periods
FROM (
    FROM ({operators/well_dated})
    WHERE pillar IS NOT NULL AND customer IS NOT NULL
    QUALIFY snapshot_no = max(snapshot_no) OVER (PARTITION BY pillar, customer, target_period)
)
GROUP BY ALL
