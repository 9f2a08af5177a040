SELECT
    uid,
    account,
    count(*) AS actions,
    count(*) FILTER (action = 'submit') AS submits,
    min(created_at) AS first_at,
    max(created_at) AS last_at
FROM action_log a
WHERE uid IS NOT NULL AND account IS NOT NULL
    AND action IN ('SA Upload', 'MKT Upload', 'PDMR Generate', 'submit')
    AND NOT EXISTS (FROM account_mapping m WHERE m.manager_uid = a.uid AND m.account = a.account)
GROUP BY ALL
