-- The run log after adding the requested runs that it lacked.
SELECT * FROM run_log
UNION ALL
SELECT s.pillar, s.uid, 'running', NULL, d.working_snapshot, s.started_at
FROM ({operators/run_starts}) s
JOIN ({operators/dates}) d ON d.cal_date = CAST(s.started_at AS DATE)
WHERE d.working_snapshot IS NOT NULL AND NOT EXISTS (
    FROM run_log r WHERE r.pillar = s.pillar AND r.uid = s.uid AND r.inserted_at = s.started_at
)
