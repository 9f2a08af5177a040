SELECT DISTINCT account AS pillar, uid, created_at AS ended_at
FROM action_log a
WHERE action = 'run end' AND run_status = 'completed'
    AND account IS NOT NULL AND uid IS NOT NULL AND created_at IS NOT NULL
    AND NOT EXISTS (
        FROM generated_file g
        WHERE g.pillar = a.account
            AND g.inserted_at >= a.created_at - INTERVAL 60 SECOND
            AND g.inserted_at <= a.created_at + INTERVAL 60 SECOND
    )
