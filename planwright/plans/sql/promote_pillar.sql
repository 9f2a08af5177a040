-- The integrated table after promoting the split pillar for snapshot 2024P09.
SELECT *
FROM target_integrated
WHERE (
    snapshot_period = '2024P09' AND (pillar = 'VET' OR customer IN ('VET_EVET', 'VET_EVET 100%'))
) IS NOT TRUE
UNION ALL
SELECT * EXCLUDE (fate)
FROM ({operators/promoted})
WHERE snapshot_period = '2024P09' AND (pillar = 'VET' OR fate = 'split')
