WITH sums AS (
    SELECT pillar, customer, category_code, target_no, snapshot_no, sum(gsv) AS gsv
    FROM ({operators/well_dated})
    WHERE gsv IS NOT NULL
    GROUP BY ALL
)
SELECT
    pillar,
    target_no - p.snapshot_no AS horizon,
    count(*) AS plans,
    CAST(sum(abs(p.gsv - c.gsv)) AS DOUBLE) / nullif(sum(abs(c.gsv)), 0) AS error_rate,
    CAST(sum(p.gsv - c.gsv) AS DOUBLE) / nullif(sum(abs(c.gsv)), 0) AS bias
FROM sums p JOIN sums c USING (pillar, customer, category_code, target_no)
WHERE c.snapshot_no = target_no AND p.snapshot_no < target_no
GROUP BY ALL
