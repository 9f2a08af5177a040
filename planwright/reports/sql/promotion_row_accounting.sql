SELECT snapshot_period, pillar, fate, count(*) AS row_count, coalesce(sum(gsv), 0) AS gsv
FROM ({operators/fates})
GROUP BY ALL
