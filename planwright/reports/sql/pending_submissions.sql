WITH owed AS (
    SELECT
        account AS pillar,
        count(DISTINCT manager_uid) AS managers,
        unnest((SELECT list(DISTINCT snapshot_period) FROM submission)) AS snapshot_period
    FROM account_mapping
    WHERE mapping_type = 1 AND account IS NOT NULL
    GROUP BY account
)
SELECT
    o.snapshot_period,
    o.pillar,
    if(s.pillar IS NULL, 'no_row', 'not_submitted') AS state,
    o.managers,
    (
        SELECT max(e.snapshot_period)
        FROM submission e
        WHERE e.pillar = o.pillar AND e.is_submit = 1 AND e.snapshot_period < o.snapshot_period
    ) AS last_submitted
FROM owed o
LEFT JOIN submission s ON s.pillar = o.pillar AND s.snapshot_period = o.snapshot_period
WHERE s.is_submit IS DISTINCT FROM 1
