WITH events AS (
    SELECT account AS pillar, snapshot_period, action, created_at
    FROM ({operators/dated_actions})
    WHERE account IS NOT NULL AND snapshot_period IS NOT NULL
),
sales AS (
    SELECT *, min(if(action = 'SA Upload', created_at, NULL))
        OVER (PARTITION BY pillar, snapshot_period) AS sa_upload_at
    FROM events
),
marketing AS (
    SELECT *, min(if(action = 'MKT Upload' AND created_at >= sa_upload_at, created_at, NULL))
        OVER (PARTITION BY pillar, snapshot_period) AS mkt_upload_at
    FROM sales
),
generation AS (
    SELECT *, min(if(action = 'PDMR Generate' AND created_at >= mkt_upload_at, created_at, NULL))
        OVER (PARTITION BY pillar, snapshot_period) AS generate_at
    FROM marketing
),
funnel AS (
    SELECT
        pillar, snapshot_period, sa_upload_at, mkt_upload_at, generate_at,
        min(created_at) FILTER (action = 'submit' AND created_at >= generate_at) AS submit_at
    FROM generation
    WHERE sa_upload_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    CAST(list_count([sa_upload_at, mkt_upload_at, generate_at, submit_at]) AS INT) AS stages,
    date_sub('second', sa_upload_at, submit_at) AS lead_seconds
FROM funnel
