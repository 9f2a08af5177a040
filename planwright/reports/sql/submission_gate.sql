WITH scoped AS (
    SELECT *, 'ALL' AS scope, true AS member FROM submission
    UNION ALL
    SELECT *, 'OMNI_ALL', starts_with(pillar, 'OMNI') OR pillar = 'DOUYIN' FROM submission
),
tallies AS (
    SELECT
        snapshot_period,
        scope,
        CAST(sum(is_submit) FILTER (member) AS BIGINT) AS submitted,
        count(DISTINCT pillar) FILTER (member) AS pillars
    FROM scoped
    GROUP BY ALL
)
SELECT
    *,
    submitted = pillars AS flag,
    snapshot_period IS NOT DISTINCT FROM ({operators/example_snapshot}) AS is_working
FROM tallies
