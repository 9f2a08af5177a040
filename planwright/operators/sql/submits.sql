-- The submits of a plan that name a pillar and fall in a snapshot.
SELECT account AS pillar, snapshot_period, created_at
FROM ({operators/dated_actions})
WHERE action = 'submit' AND lower(module) = 'pdmr'
    AND account IS NOT NULL AND snapshot_period IS NOT NULL
