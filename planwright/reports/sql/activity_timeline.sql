WITH entries AS (
    SELECT pillar, status AS message, inserted_at AS event_time, uid, status_code
    FROM run_log
    WHERE snapshot_period = ({operators/example_snapshot})
    UNION ALL
    SELECT account, action, created_at, uid, ''
    FROM action_log
    WHERE action = 'submit' AND lower(module) = 'pdmr'
)
SELECT
    pillar,
    rank() OVER (PARTITION BY pillar ORDER BY event_time NULLS FIRST) AS position,
    * EXCLUDE (pillar)
FROM entries
