SELECT
    snapshot_period,
    count(*) AS pillars,
    CAST(sum(is_submit) AS BIGINT) AS submitted,
    count(*) = sum(is_submit) AS flag
FROM ({plans/upsert_submission})
GROUP BY snapshot_period
