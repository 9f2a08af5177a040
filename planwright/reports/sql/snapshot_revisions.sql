WITH cells AS (
    SELECT
        snapshot_period, snapshot_no, pillar, customer, category_code, target_no,
        coalesce(sum(gsv), 0) AS gsv
    FROM ({operators/well_dated})
    GROUP BY ALL
),
compared AS (
    SELECT DISTINCT snapshot_period, snapshot_no
    FROM cells
    WHERE snapshot_no - 1 IN (SELECT snapshot_no FROM cells)
)
SELECT
    c.snapshot_period,
    coalesce(n.pillar, o.pillar) AS pillar,
    count(*) FILTER (o.gsv IS NULL) AS added,
    count(*) FILTER (n.gsv IS NULL) AS dropped,
    count(*) FILTER (n.gsv <> o.gsv) AS changed,
    count(*) FILTER (n.gsv = o.gsv) AS kept,
    coalesce(sum(o.gsv), 0) AS old_gsv,
    coalesce(sum(n.gsv), 0) AS new_gsv
FROM cells n
FULL JOIN cells o
    ON n.snapshot_no = o.snapshot_no + 1 AND n.target_no = o.target_no
    AND n.pillar IS NOT DISTINCT FROM o.pillar AND n.customer IS NOT DISTINCT FROM o.customer
    AND n.category_code IS NOT DISTINCT FROM o.category_code
JOIN compared c ON c.snapshot_no = coalesce(n.snapshot_no, o.snapshot_no + 1)
WHERE coalesce(n.target_no, o.target_no) > c.snapshot_no
GROUP BY ALL
