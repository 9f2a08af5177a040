WITH customers AS (
    SELECT
        snapshot_period,
        if(t.customer = 'VET_EVET 100%', 'VET_EVET', t.customer) AS customer,
        sum(gsv) AS gsv
    FROM target_integrated t
    WHERE snapshot_period IS NOT NULL AND t.customer IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    rank() OVER from_top AS gsv_rank,
    CAST(gsv AS DOUBLE) / sum(gsv) OVER whole AS gsv_share,
    CAST(sum(gsv) OVER from_top AS DOUBLE) / sum(gsv) OVER whole AS cumulative_share
FROM customers
WHERE gsv > 0
WINDOW
    whole AS (PARTITION BY snapshot_period),
    from_top AS (PARTITION BY snapshot_period ORDER BY gsv DESC)
