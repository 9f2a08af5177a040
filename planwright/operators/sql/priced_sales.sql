-- The closed value of priced products, beside the price of that period.
SELECT l.customer, l.category_code, l.target_period, p.price, sum(l.gsv) AS gsv
FROM target_landing l
JOIN ({operators/period_prices}) p
    ON p.customer = l.customer AND p.category_code = l.category_code
    AND p.price_period = l.target_period
WHERE l.target_period = l.snapshot_period
    AND l.product_type IN ('sellable', 'fg') AND l.gsv IS NOT NULL
GROUP BY ALL
