SELECT
    pillar,
    fiscal_year,
    period,
    list(file_name ORDER BY file_name NULLS FIRST) AS files,
    count(*) AS file_count
FROM generated_file
GROUP BY ALL
