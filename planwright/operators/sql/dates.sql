-- Each calendar date with its period and its working snapshot.
SELECT
    cal_date,
    fiscal_year || 'P' || printf('%02d', period_no) AS current_period,
    CASE
        WHEN period_no > 1 THEN fiscal_year || 'P' || printf('%02d', period_no - 1)
        WHEN period_no = 1 THEN (fiscal_year - 1) || 'P13'
    END AS working_snapshot
FROM fiscal_calendar
