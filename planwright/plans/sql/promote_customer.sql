-- The integrated table after loading the direct pillar's customers for snapshot 2024P09.
WITH landed AS (SELECT * FROM target_landing WHERE pillar = 'D2C' AND snapshot_period = '2024P09')
SELECT * FROM target_integrated ANTI JOIN landed USING (pillar, snapshot_period, customer)
UNION ALL
SELECT * FROM landed WHERE customer IS NOT NULL AND target_period > snapshot_period
