SELECT pillar, fiscal_year, period, inserted_at, file_name
FROM generated_file
WHERE pillar IS NOT NULL AND inserted_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY pillar
    ORDER BY
        inserted_at DESC, file_name DESC NULLS LAST, fiscal_year DESC NULLS LAST,
        period DESC NULLS LAST
) = 1
