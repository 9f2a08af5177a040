-- Each listed pillar's outcome and promoted totals in the cycle of snapshot 2024P09.
WITH outcomes AS (
    SELECT DISTINCT
        account AS pillar,
        CASE
            WHEN NOT EXISTS (
                FROM input_control
                WHERE open_period = '2024P09'
                    AND inserted_at = (SELECT max(inserted_at) FROM input_control)
            ) THEN 'closed'
            WHEN account IN (
                SELECT pillar FROM run_log WHERE status = 'running' AND snapshot_period = '2024P09'
            ) THEN 'busy'
            ELSE 'completed'
        END AS outcome
    FROM account_mapping
    WHERE mapping_type = 1 AND account IS NOT NULL
),
promoted AS (SELECT * FROM ({operators/promoted}) WHERE snapshot_period = '2024P09')
SELECT
    o.pillar,
    o.outcome,
    count(p.pillar) AS promoted_rows,
    coalesce(sum(p.gsv), 0) AS gsv,
    coalesce(sum(p.volume), 0) AS volume
FROM outcomes o
LEFT JOIN promoted p ON p.pillar = o.pillar AND o.outcome = 'completed'
GROUP BY ALL
