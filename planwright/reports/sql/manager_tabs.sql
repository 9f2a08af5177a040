SELECT
    manager_uid,
    mapping_type,
    rank() OVER (PARTITION BY manager_uid, mapping_type ORDER BY sort_index NULLS FIRST)
        AS position,
    account,
    tab_name
FROM account_mapping
WHERE manager_uid IS NOT NULL AND mapping_type IN (1, 2, 3)
