WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS baskets, count(DISTINCT basket_id) OVER () AS all_baskets
    FROM ${basket_products}
)
SELECT one.product_name AS product_a, other.product_name AS product_b, count(*) AS basket_count,
    one.baskets AS baskets_a, other.baskets AS baskets_b, one.all_baskets
FROM lines AS one JOIN lines AS other USING (basket_id)
WHERE product_a <> product_b
GROUP BY ALL
HAVING basket_count >= 5
