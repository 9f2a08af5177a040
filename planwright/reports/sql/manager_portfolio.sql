SELECT
    manager_uid,
    snapshot_period,
    count(DISTINCT pillar) AS accounts,
    coalesce(sum(gsv), 0) AS gsv,
    coalesce(sum(gsv) FILTER (is_submit = 1), 0) AS submitted_gsv
FROM (SELECT DISTINCT manager_uid, account AS pillar FROM account_mapping WHERE mapping_type = 1)
JOIN target_integrated USING (pillar)
LEFT JOIN submission USING (pillar, snapshot_period)
WHERE manager_uid IS NOT NULL AND snapshot_period IS NOT NULL
GROUP BY ALL
