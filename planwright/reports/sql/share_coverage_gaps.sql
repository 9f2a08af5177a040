WITH needed AS (
    SELECT
        customer,
        snapshot_period,
        period || 'Y' || CAST(fiscal_year AS VARCHAR)[3:4] AS share_period,
        count(*) AS target_rows,
        coalesce(sum(gsv), 0) AS gsv
    FROM ({operators/fates})
    WHERE fate = 'split'
    GROUP BY ALL
)
SELECT
    snapshot_period,
    share_period,
    CASE
        WHEN count(s.customer) = 0 THEN 'missing'
        WHEN count(s.customer) > 1 THEN 'repeated'
        WHEN min(share) IS NULL THEN 'null_share'
        WHEN min(share) NOT BETWEEN 0 AND 1 THEN 'out_of_range'
    END AS problem,
    count(s.customer) AS share_rows,
    target_rows,
    gsv
FROM needed LEFT JOIN customer_share s USING (customer, snapshot_period, share_period)
GROUP BY snapshot_period, share_period, target_rows, gsv
HAVING problem IS NOT NULL
