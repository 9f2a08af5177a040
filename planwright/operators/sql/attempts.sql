-- The distinct finished runs, and whether each failed.
SELECT pillar, uid, inserted_at, bool_or(starts_with(status, 'failed')) AS failed
FROM run_log
WHERE (status = 'completed' OR starts_with(status, 'failed'))
    AND pillar IS NOT NULL AND uid IS NOT NULL AND inserted_at IS NOT NULL
GROUP BY ALL
