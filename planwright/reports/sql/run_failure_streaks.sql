WITH numbered AS (
    SELECT
        *,
        count(*) FILTER (NOT failed) OVER (
            PARTITION BY pillar, uid ORDER BY inserted_at DESC
        ) AS successes_to_come
    FROM ({operators/attempts})
)
SELECT
    pillar,
    uid,
    min(inserted_at) FILTER (failed) AS first_failed_at,
    max(inserted_at) FILTER (failed) AS last_failed_at,
    count(*) FILTER (failed) AS failures,
    min(inserted_at) FILTER (NOT failed) AS recovered_at
FROM numbered
GROUP BY pillar, uid, successes_to_come
HAVING failures >= 2
