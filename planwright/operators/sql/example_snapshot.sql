-- The working snapshot of 25 September 2024.
SELECT working_snapshot FROM ({operators/dates}) WHERE cal_date = DATE '2024-09-25'
