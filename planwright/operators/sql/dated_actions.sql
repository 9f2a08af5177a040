-- The action log with the working snapshot of each row, or null.
SELECT a.*, d.working_snapshot AS snapshot_period
FROM action_log a
LEFT JOIN ({operators/dates}) d ON d.cal_date = CAST(a.created_at AS DATE)
