-- The run log after each open run took its first fitting outcome.
WITH ends AS (
    SELECT * FROM ({operators/dated_actions}) WHERE action = 'run end' AND run_status IS NOT NULL
)
SELECT
    r.pillar,
    r.uid,
    coalesce(e.run_status, r.status) AS status,
    if(e.run_status IS NULL, r.status_code, e.status_code) AS status_code,
    r.snapshot_period,
    r.inserted_at
FROM (SELECT *, row_number() OVER () AS row_no FROM run_log) r
LEFT JOIN ends e
    ON r.status = 'running' AND e.account = r.pillar AND e.uid = r.uid
    AND e.snapshot_period = r.snapshot_period
    AND (r.inserted_at IS NULL OR e.created_at >= r.inserted_at)
QUALIFY row_number() OVER (
    PARTITION BY r.row_no ORDER BY e.created_at, e.run_status, e.status_code NULLS LAST
) = 1
