SELECT snapshot_period, pillar, count(*) AS lines, coalesce(sum(gsv), 0) AS gsv
FROM ({plans/current_lines})
WHERE target_period > snapshot_period
GROUP BY ALL
