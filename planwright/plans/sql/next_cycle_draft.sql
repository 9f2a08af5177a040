-- The draft of snapshot 2024P10.
SELECT * REPLACE ('2024P10' AS snapshot_period)
FROM target_integrated t
WHERE t.snapshot_period = '2024P09' AND target_period > '2024P10'
    AND pillar IN (SELECT account FROM account_mapping WHERE mapping_type = 1)
