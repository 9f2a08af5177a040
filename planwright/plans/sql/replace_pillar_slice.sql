-- The integrated table after promoting an ordinary pillar for snapshot 2024P09.
SELECT *
FROM target_integrated
WHERE (snapshot_period = '2024P09' AND pillar = 'DOUYIN') IS NOT TRUE
UNION ALL
SELECT * EXCLUDE (fate)
FROM ({operators/promoted})
WHERE snapshot_period = '2024P09' AND pillar = 'DOUYIN' AND fate <> 'split'
