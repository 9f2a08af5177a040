WITH logged AS (
    SELECT pillar, snapshot_period, count(*) AS submits, max(created_at) AS last_submit_at
    FROM ({operators/submits})
    GROUP BY ALL
)
SELECT
    pillar,
    snapshot_period,
    if(submits IS NULL, 'flag_without_submit', 'submit_without_flag') AS finding,
    is_submit,
    coalesce(submits, 0) AS submits,
    last_submit_at
FROM submission FULL JOIN logged USING (pillar, snapshot_period)
WHERE (is_submit IS NOT DISTINCT FROM 1) = (logged.submits IS NULL)
