WITH days AS (
    SELECT
        current_period AS target_period,
        cal_date,
        count(*) OVER (PARTITION BY current_period) AS n
    FROM ({operators/dates})
)
SELECT
    snapshot_period,
    pillar,
    CAST(date_trunc('month', cal_date) AS DATE) AS month_start,
    fsum(CAST(gsv AS DOUBLE) / coalesce(n, 1)) AS gsv
FROM target_integrated t LEFT JOIN days USING (target_period)
WHERE t.gsv IS NOT NULL
GROUP BY ALL
