WITH sales AS (
    SELECT
        *,
        CAST(gsv AS DOUBLE) / CAST(price AS DOUBLE) AS volume,
        TRY_CAST(target_period[1:4] AS INT) * 13 + TRY_CAST(target_period[6:7] AS INT) AS period_no
    FROM ({operators/priced_sales})
    WHERE regexp_full_match(target_period, '[0-9]{4}P(0[1-9]|1[0-3])')
)
SELECT
    n.category_code,
    n.target_period,
    count(*) AS customers,
    sum(n.gsv - o.gsv) AS gsv_change,
    sum((n.volume - o.volume) * o.price) AS volume_effect,
    sum((n.price - o.price) * n.volume) AS price_effect
FROM sales n
JOIN sales o
    ON o.customer = n.customer AND o.category_code = n.category_code
    AND o.period_no = n.period_no - 1
GROUP BY ALL
