SELECT
    pillar,
    snapshot_period,
    submitted_at,
    count(*) AS late_rows,
    coalesce(sum(gsv), 0) AS late_gsv,
    max(insert_time) AS last_change_at
FROM target_landing
JOIN (
    SELECT pillar, snapshot_period, max(created_at) AS submitted_at
    FROM ({operators/submits})
    GROUP BY ALL
) USING (pillar, snapshot_period)
WHERE insert_time > submitted_at
GROUP BY ALL
