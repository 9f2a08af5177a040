SELECT file_name, inserted_at
FROM file_registry
WHERE kind = 'GSV Forecast table'
QUALIFY row_number() OVER (ORDER BY inserted_at DESC NULLS LAST, file_name DESC NULLS LAST) = 1
