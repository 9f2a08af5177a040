WITH accounts AS (
    SELECT account FROM account_mapping
    UNION SELECT pillar FROM target_landing
    UNION SELECT account FROM action_log
    UNION SELECT pillar FROM run_log
    UNION SELECT pillar FROM submission
),
counted AS (
    SELECT
        account,
        EXISTS (FROM account_mapping m WHERE m.account = a.account AND mapping_type = 1) AS listed,
        (SELECT count(*) FROM target_landing WHERE pillar = a.account) AS landing_rows,
        (SELECT count(*) FROM action_log l WHERE l.account = a.account) AS action_rows,
        (SELECT count(*) FROM run_log WHERE pillar = a.account) AS run_rows,
        (SELECT count(*) FROM submission WHERE pillar = a.account AND is_submit = 1)
            AS submitted_rows
    FROM accounts a
    WHERE account IS NOT NULL
)
SELECT account, if(listed, 'idle', 'unmapped') AS finding, * EXCLUDE (account, listed)
FROM counted
WHERE if(
    listed,
    landing_rows + action_rows + run_rows = 0,
    landing_rows + action_rows + run_rows + submitted_rows > 0
)
