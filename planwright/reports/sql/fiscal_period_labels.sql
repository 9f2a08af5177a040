SELECT cal_date, current_period, working_snapshot, count(created_at) AS actions
FROM ({operators/dates})
FULL JOIN (SELECT CAST(created_at AS DATE) AS cal_date, created_at FROM action_log) USING (cal_date)
WHERE cal_date IS NOT NULL
GROUP BY ALL
