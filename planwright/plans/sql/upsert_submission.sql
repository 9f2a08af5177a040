-- The submission table after applying every logged submit.
WITH submitted AS (
    SELECT DISTINCT pillar, 1 AS is_submit, snapshot_period FROM ({operators/submits})
)
SELECT * FROM submission ANTI JOIN submitted USING (pillar, snapshot_period)
UNION ALL
SELECT * FROM submitted
