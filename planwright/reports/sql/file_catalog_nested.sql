SELECT pillar, list(struct_pack(fiscal_year, periods) ORDER BY fiscal_year NULLS FIRST) AS years
FROM (
    SELECT
        pillar,
        fiscal_year,
        list(struct_pack(period, files) ORDER BY period NULLS FIRST) AS periods
    FROM ({reports/file_catalog})
    GROUP BY ALL
)
GROUP BY pillar
