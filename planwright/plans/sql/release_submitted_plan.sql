-- Each scope's gate on 7 September 2024, and the rows that it releases and withholds.
WITH runs AS (
    SELECT scope,
        (SELECT working_snapshot FROM ({operators/dates}) WHERE cal_date = DATE '2024-09-07')
            AS snapshot_period
    FROM (VALUES ('OMNI_ALL'), ('ALL')) scopes(scope)
),
members AS (
    SELECT DISTINCT scope, snapshot_period, pillar
    FROM runs, (SELECT pillar FROM submission UNION SELECT pillar FROM target_integrated)
    WHERE scope = 'ALL' OR starts_with(pillar, 'OMNI') OR pillar = 'DOUYIN'
),
flagged AS (
    SELECT *, sum(is_submit) OVER whole = count(s.pillar) OVER whole AS flag
    FROM members
    LEFT JOIN submission s USING (pillar, snapshot_period)
    WINDOW whole AS (PARTITION BY scope)
),
plans AS (
    SELECT scope, gsv, (flag AND is_submit = 1) IS TRUE AS released
    FROM flagged
    JOIN target_integrated USING (pillar, snapshot_period)
)
SELECT
    scope,
    snapshot_period,
    (SELECT max(flag) FROM flagged WHERE flagged.scope = runs.scope) AS flag,
    count(*) FILTER (released) AS released_rows,
    coalesce(sum(gsv) FILTER (released), 0) AS released_gsv,
    count(*) FILTER (NOT released) AS withheld_rows
FROM runs
LEFT JOIN plans USING (scope)
GROUP BY runs.scope, snapshot_period
