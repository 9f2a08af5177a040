SELECT account AS pillar, action AS message, created_at AS event_time, uid
FROM action_log
WHERE action = 'submit' AND lower(module) = 'pdmr' AND account IS NOT NULL
QUALIFY created_at = max(created_at) OVER (PARTITION BY account)
