WITH marked AS (
    SELECT *, starts_with(status, 'failed') AS is_failure FROM (SELECT DISTINCT * FROM run_log)
),
counted AS (
    SELECT
        *,
        count(*) FILTER (is_failure)
            OVER (PARTITION BY pillar, snapshot_period, status_code) AS alike
    FROM marked
)
SELECT
    pillar,
    snapshot_period,
    count(*) AS runs,
    count(*) FILTER (status = 'completed') AS completed,
    count(*) FILTER (is_failure) AS failed,
    count(*) FILTER (status = 'running') AS running,
    failed / nullif(failed + completed, 0) AS failure_rate,
    first(status_code ORDER BY alike DESC, status_code)
        FILTER (is_failure AND status_code IS NOT NULL) AS top_failure_code
FROM counted
GROUP BY pillar, snapshot_period
