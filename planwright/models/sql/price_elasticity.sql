WITH centred AS (
    SELECT
        customer,
        category_code,
        ln(price) - avg(ln(price)) OVER pair AS x,
        ln(gsv) - ln(price) - avg(ln(gsv) - ln(price)) OVER pair AS y,
        min(price) OVER pair < max(price) OVER pair AS varies
    FROM ({operators/priced_sales})
    WHERE gsv > 0
    WINDOW pair AS (PARTITION BY customer, category_code)
)
SELECT
    category_code,
    count(*) AS observations,
    count(DISTINCT customer) AS customers,
    if(bool_or(varies), sum(x * y) / nullif(sum(x * x), 0), NULL) AS elasticity
FROM centred
GROUP BY category_code
