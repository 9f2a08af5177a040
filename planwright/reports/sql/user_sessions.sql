WITH marked AS (
    SELECT
        *,
        created_at > lag(created_at) OVER (PARTITION BY uid ORDER BY created_at)
            + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM action_log WHERE uid IS NOT NULL AND created_at IS NOT NULL)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (after_pause) OVER (PARTITION BY uid ORDER BY created_at) AS session_no
    FROM marked
)
SELECT
    uid,
    min(created_at) AS started_at,
    max(created_at) AS ended_at,
    count(*) AS actions,
    count(DISTINCT account) AS accounts,
    count(*) FILTER (action = 'submit') > 0 AS submitted
FROM numbered
GROUP BY uid, session_no
