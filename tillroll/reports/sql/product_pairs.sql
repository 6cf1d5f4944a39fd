WITH lines AS (SELECT basket_id, product_name, count(*) AS copies FROM ${clean_sales} GROUP BY ALL)
SELECT one.product_name AS product_a, other.product_name AS product_b,
    sum(one.copies * other.copies)::BIGINT AS frequency
FROM lines AS one JOIN lines AS other USING (basket_id)
WHERE product_a <> product_b
GROUP BY ALL
ORDER BY frequency DESC, product_a, product_b
LIMIT 10
