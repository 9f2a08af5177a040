-- The run log after expiring, on 25 September 2024, the day-old runs that reported no end.
SELECT r.* REPLACE (
    CASE
        WHEN r.status = 'running' AND r.inserted_at < TIMESTAMP '2024-09-24' AND NOT EXISTS (
            FROM action_log a
            WHERE a.action = 'run end' AND a.account = r.pillar AND a.uid = r.uid
                AND a.created_at >= r.inserted_at
        ) THEN 'expired'
        ELSE r.status
    END AS status
)
FROM run_log r
