SELECT
    s.*,
    e.created_at AS ended_at,
    coalesce(e.run_status, 'running') AS status,
    e.status_code,
    date_sub('second', s.started_at, e.created_at) AS seconds
FROM ({operators/run_starts}) s
LEFT JOIN (FROM action_log WHERE action = 'run end' AND run_status IS NOT NULL) e
    ON e.account = s.pillar AND e.uid = s.uid AND e.created_at >= s.started_at
QUALIFY row_number() OVER (
    PARTITION BY s.pillar, s.uid, s.started_at
    ORDER BY e.created_at, e.run_status, e.status_code NULLS LAST
) = 1
