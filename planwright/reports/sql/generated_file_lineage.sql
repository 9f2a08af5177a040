WITH forecasts AS (
    SELECT max(file_name) AS forecast_file, inserted_at AS forecast_at
    FROM file_registry
    WHERE kind = 'GSV Forecast table' AND inserted_at IS NOT NULL
    GROUP BY inserted_at
),
timed AS (
    SELECT
        *,
        (SELECT max(forecast_at) FROM forecasts WHERE forecast_at <= g.inserted_at) AS forecast_at,
        (
            SELECT max(created_at)
            FROM action_log
            WHERE action = 'SA Upload' AND account = g.pillar AND created_at <= g.inserted_at
        ) AS upload_at
    FROM generated_file g
)
SELECT pillar, file_name, inserted_at, forecast_file, forecast_at, upload_at
FROM timed LEFT JOIN forecasts USING (forecast_at)
