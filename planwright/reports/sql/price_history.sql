WITH islands AS (
    SELECT
        *,
        CAST(price_period[1:4] AS INT) * 13 + CAST(price_period[6:7] AS INT) - row_number() OVER (
            PARTITION BY customer, category_code, price ORDER BY price_period
        ) AS island
    FROM ({operators/period_prices})
    WHERE regexp_full_match(price_period, '[0-9]{4}P(0[1-9]|1[0-3])')
)
SELECT
    customer,
    category_code,
    min(price_period) AS valid_from,
    max(price_period) AS valid_to,
    CAST(count(*) AS INT) AS periods,
    price,
    price - lag(price) OVER (
        PARTITION BY customer, category_code ORDER BY min(price_period)
    ) AS change
FROM islands
GROUP BY customer, category_code, price, island
