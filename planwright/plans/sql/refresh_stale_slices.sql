-- The integrated table after promoting the slices that have newer landed lines.
WITH landed AS (
    SELECT pillar, snapshot_period, max(insert_time) AS landed_at
    FROM target_landing
    GROUP BY ALL
),
loaded AS (
    SELECT pillar, snapshot_period, max(insert_time) AS loaded_at
    FROM target_integrated
    GROUP BY ALL
),
stale AS (
    SELECT pillar, snapshot_period
    FROM landed LEFT JOIN loaded USING (pillar, snapshot_period)
    WHERE loaded_at IS NULL OR loaded_at < landed_at
)
SELECT * FROM target_integrated ANTI JOIN stale USING (pillar, snapshot_period)
UNION ALL
SELECT * EXCLUDE (fate) FROM ({operators/promoted}) SEMI JOIN stale USING (pillar, snapshot_period)
