WITH points AS (
    SELECT product_name, ln(quantity) AS log_units, ln(1 - discount_percent / 100) AS log_price
    FROM ${clean_sales}
    WHERE quantity > 0 AND discount_percent >= 0 AND discount_percent < 100
)
SELECT product_name, count(*) AS row_count,
    if(count(DISTINCT log_units) = 1, 0, regr_slope(log_units, log_price)) AS elasticity,
    regr_intercept(log_units, log_price) AS intercept
FROM points
GROUP BY product_name
HAVING row_count >= 30 AND count(DISTINCT log_price) > 1
