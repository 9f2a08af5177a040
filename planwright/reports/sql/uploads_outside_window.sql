SELECT
    l.pillar,
    l.snapshot_period,
    c.open_period,
    count(*) AS row_count,
    min(l.insert_time) AS first_at,
    max(l.insert_time) AS last_at
FROM (FROM target_landing WHERE insert_time IS NOT NULL AND snapshot_period IS NOT NULL) l
ASOF LEFT JOIN (
    SELECT inserted_at, max(open_period) AS open_period
    FROM input_control
    WHERE inserted_at IS NOT NULL
    GROUP BY inserted_at
) c ON l.insert_time >= c.inserted_at
WHERE c.open_period IS DISTINCT FROM l.snapshot_period
GROUP BY ALL
