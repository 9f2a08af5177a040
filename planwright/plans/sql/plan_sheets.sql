-- The sheet rows of snapshot 2024P09.
SELECT
    pillar,
    customer,
    category_code,
    fiscal_year,
    sum(gsv) FILTER (period = 'P01') AS p01,
    sum(gsv) FILTER (period = 'P02') AS p02,
    sum(gsv) FILTER (period = 'P03') AS p03,
    sum(gsv) FILTER (period = 'P04') AS p04,
    sum(gsv) FILTER (period = 'P05') AS p05,
    sum(gsv) FILTER (period = 'P06') AS p06,
    sum(gsv) FILTER (period = 'P07') AS p07,
    sum(gsv) FILTER (period = 'P08') AS p08,
    sum(gsv) FILTER (period = 'P09') AS p09,
    sum(gsv) FILTER (period = 'P10') AS p10,
    sum(gsv) FILTER (period = 'P11') AS p11,
    sum(gsv) FILTER (period = 'P12') AS p12,
    sum(gsv) FILTER (period = 'P13') AS p13,
    sum(gsv) AS total
FROM target_integrated
WHERE snapshot_period = '2024P09' AND pillar IS NOT NULL
GROUP BY ALL
