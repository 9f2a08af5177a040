WITH planned AS (
    SELECT snapshot_period, pillar, category_code, target_period, sum(gsv) AS planned_gsv
    FROM target_integrated
    WHERE (snapshot_period || pillar || category_code) IS NOT NULL
        AND regexp_full_match(target_period, '[0-9]{4}P(0[1-9]|1[0-3])')
    GROUP BY ALL
),
year_before AS (
    SELECT
        pillar,
        category_code,
        printf('%04d', CAST(snapshot_period[1:4] AS INT) + 1) || snapshot_period[5:]
            AS target_period,
        sum(gsv) AS prior_gsv
    FROM ({operators/well_dated})
    WHERE snapshot_no = target_no
    GROUP BY ALL
)
SELECT
    planned.*,
    prior_gsv,
    if(prior_gsv > 0, CAST(planned_gsv - prior_gsv AS DOUBLE) / prior_gsv, NULL) AS growth
FROM planned LEFT JOIN year_before USING (pillar, category_code, target_period)
