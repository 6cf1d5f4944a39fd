WITH owned AS (
    SELECT DISTINCT customer_id, product_name FROM ${clean_sales}
    WHERE customer_id IS NOT NULL AND product_name != 'Unknown'
), offers AS (
    SELECT customer_id, product_b AS product_name, product_a AS bought_product, confidence
    FROM owned JOIN ${product_association_rules} ON owned.product_name = product_a
    QUALIFY row_number() OVER (PARTITION BY customer_id, product_b ORDER BY confidence DESC, product_a) = 1
)
SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, product_name)::INTEGER AS recommendation_rank,
    product_name, bought_product, confidence
FROM offers ANTI JOIN owned USING (customer_id, product_name)
QUALIFY recommendation_rank <= 5
