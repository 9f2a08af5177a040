WITH sides AS (
    SELECT *, false AS is_new, (customer IN ('VET_EVET', 'VET_EVET 100%')) IS TRUE AS split
    FROM target_integrated
    UNION ALL
    SELECT * EXCLUDE (fate), true, fate = 'split' FROM ({operators/promoted})
),
moves AS (
    SELECT *, 'own_pillar' AS load, NOT (is_new AND split AND pillar <> 'VET') AS moved FROM sides
    UNION ALL
    SELECT *, 'split_pillar', split FROM sides WHERE pillar <> 'VET'
    UNION ALL
    SELECT *, 'cycle', true FROM sides SEMI JOIN ({reports/distinct_pillars}) USING (pillar)
)
SELECT
    snapshot_period,
    pillar,
    load,
    CASE WHEN bool_and(is_new) THEN 'created' WHEN bool_or(stays) THEN 'replaced' ELSE 'emptied' END
        AS effect,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (stays) AS rows_after,
    coalesce(sum(gsv) FILTER (NOT is_new), 0) AS gsv_before,
    coalesce(sum(gsv) FILTER (stays), 0) AS gsv_after,
    coalesce(sum(volume) FILTER (NOT is_new), 0) AS volume_before,
    coalesce(sum(volume) FILTER (stays), 0) AS volume_after,
    count(*) FILTER (NOT is_new AND gsv + volume IS NULL) AS incomplete_before,
    count(*) FILTER (stays AND gsv + volume IS NULL) AS incomplete_after
FROM (SELECT *, is_new = moved AS stays FROM moves)
WHERE pillar IS NOT NULL AND snapshot_period IS NOT NULL
GROUP BY snapshot_period, pillar, load
HAVING bool_or(moved)
