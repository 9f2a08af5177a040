WITH goals AS (
    SELECT snapshot_period, pillar, target_period, (round(sum(gsv), 2) * 100)::HUGEINT AS goal
    FROM target_integrated
    WHERE (snapshot_period || pillar || target_period) IS NOT NULL
    GROUP BY ALL
    HAVING goal > 0
),
recipients AS (
    SELECT g.snapshot_period, g.pillar, customer, category_code, sum(gsv) AS base_gsv
    FROM (SELECT DISTINCT snapshot_period, pillar FROM goals) g
    JOIN target_landing l ON l.pillar = g.pillar AND l.snapshot_period <= g.snapshot_period
    WHERE l.target_period = l.snapshot_period AND (customer || category_code) IS NOT NULL
    GROUP BY ALL
    HAVING base_gsv > 0
),
shares AS (
    SELECT *, (base_gsv * 100)::HUGEINT AS base,
        goal * base // sum(base) OVER one_goal AS share,
        goal * base % sum(base) OVER one_goal AS remainder
    FROM goals
    LEFT JOIN recipients USING (snapshot_period, pillar)
    WINDOW one_goal AS (PARTITION BY snapshot_period, pillar, target_period)
)
SELECT snapshot_period, pillar, target_period, customer, category_code, base_gsv,
    0.01 * coalesce(
        share + (
            row_number() OVER (one_goal ORDER BY remainder DESC, customer, category_code)
            <= goal - sum(share) OVER one_goal
        )::INT,
        goal
    )::DECIMAL(32, 0) AS allocated_gsv
FROM shares
WINDOW one_goal AS (PARTITION BY snapshot_period, pillar, target_period)
