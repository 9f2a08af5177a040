SELECT
    date_trunc('hour', created_at) AS hour_start,
    action,
    count(*) AS actions,
    count(*) FILTER (starts_with(run_status, 'failed')) AS failures
FROM (SELECT DISTINCT * FROM action_log WHERE created_at IS NOT NULL)
GROUP BY ALL
