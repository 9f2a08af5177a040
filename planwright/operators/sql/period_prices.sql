-- The greatest positive price of each customer, category and period.
SELECT customer, category_code, fiscal_year || period AS price_period, max(price) AS price
FROM product_price
WHERE price > 0 AND (customer || category_code || fiscal_year || period) IS NOT NULL
GROUP BY ALL
