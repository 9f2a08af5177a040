WITH landed AS (
    SELECT
        struct_pack(snapshot_period, pillar, customer, category_code, target_period) AS cell,
        coalesce(sum(gsv), 0) AS landed_gsv
    FROM ({operators/fates})
    WHERE fate IN ('split', 'priced', 'passed')
    GROUP BY ALL
),
loaded AS (
    SELECT
        struct_pack(snapshot_period, pillar, customer, category_code, target_period) AS cell,
        coalesce(sum(gsv), 0) AS integrated_gsv
    FROM (
        SELECT * REPLACE (if(customer = 'VET_EVET 100%', 'VET_EVET', customer) AS customer)
        FROM target_integrated
    )
    GROUP BY ALL
)
SELECT
    unnest(coalesce(landed.cell, loaded.cell)),
    CASE
        WHEN integrated_gsv IS NULL THEN 'missing'
        WHEN landed_gsv IS NULL THEN 'orphan'
        ELSE 'changed'
    END AS finding,
    landed_gsv,
    integrated_gsv
FROM landed FULL JOIN loaded ON landed.cell IS NOT DISTINCT FROM loaded.cell
WHERE landed_gsv IS DISTINCT FROM integrated_gsv
