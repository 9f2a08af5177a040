WITH spans AS (
    SELECT s.pillar, s.uid, s.started_at, min(e.created_at) AS ended_at
    FROM ({operators/run_starts}) s
    JOIN action_log e ON e.account = s.pillar AND e.uid = s.uid AND e.created_at >= s.started_at
    WHERE e.action = 'run end'
    GROUP BY ALL
),
levels AS (
    SELECT
        started_at,
        (
            SELECT count(*)
            FROM spans o
            WHERE o.started_at <= s.started_at AND s.started_at < o.ended_at
        ) AS open_runs
    FROM spans s
)
SELECT
    CAST(started_at AS DATE) AS run_date,
    count(*) AS runs,
    max(open_runs) AS peak_open,
    first(started_at ORDER BY open_runs DESC, started_at) AS peak_at
FROM levels
GROUP BY ALL
