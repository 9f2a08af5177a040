-- Four decimal places hold the median of differences from a median exactly.
WITH centred AS (
    SELECT
        *,
        median(CAST(gsv AS DECIMAL(24, 4))) OVER product AS middle,
        count(*) OVER product AS lines
    FROM target_landing
    WHERE gsv IS NOT NULL
    WINDOW product AS (PARTITION BY customer, category_code, bag_size)
),
measured AS (
    SELECT
        *,
        median(abs(gsv - middle)) OVER (PARTITION BY customer, category_code, bag_size) AS spread
    FROM centred
)
SELECT
    snapshot_period, pillar, customer, category_code, bag_size, target_period, gsv,
    CAST(middle AS DOUBLE) AS median_gsv,
    CAST(spread AS DOUBLE) AS mad
FROM measured
WHERE lines >= 8 AND spread > 0 AND abs(gsv - middle) > 10 * spread
