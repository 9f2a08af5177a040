SELECT
    pillar,
    max(created_at) FILTER (action = 'SA Upload') AS sa_upload_at,
    max(created_at) FILTER (action = 'MKT Upload') AS mkt_upload_at,
    max(created_at) FILTER (action = 'PDMR Generate') AS generate_at,
    max(created_at) FILTER (action = 'submit') AS submit_at
FROM ({reports/distinct_pillars})
LEFT JOIN action_log ON account = pillar
GROUP BY pillar
