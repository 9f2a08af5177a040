WITH members AS (
    SELECT snapshot_period, pillar, attribute, member, sum(gsv) AS gsv
    FROM (
        SELECT
            *,
            unnest(['species', 'bag_size', 'product_type']) AS attribute,
            unnest([species, bag_size, product_type]) AS member
        FROM target_integrated
        WHERE gsv > 0
    )
    GROUP BY ALL
)
SELECT
    *,
    CAST(gsv AS DOUBLE) / sum(gsv) OVER (PARTITION BY snapshot_period, attribute, pillar)
        AS pillar_share,
    CAST(sum(gsv) OVER (PARTITION BY snapshot_period, attribute, member) AS DOUBLE)
        / sum(gsv) OVER (PARTITION BY snapshot_period, attribute) AS overall_share
FROM members
