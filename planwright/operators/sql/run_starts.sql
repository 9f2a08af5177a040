-- The distinct, fully identified requests for a run.
SELECT DISTINCT account AS pillar, uid, created_at AS started_at
FROM action_log
WHERE action = 'PDMR Generate'
    AND account IS NOT NULL AND uid IS NOT NULL AND created_at IS NOT NULL
