WITH RECURSIVE links AS (
    SELECT product_a, product_b FROM ${shared_baskets} WHERE 20 * basket_count >= baskets_a + baskets_b - basket_count
), reachable AS (
    SELECT product_a, product_a AS reached FROM links
    UNION
    SELECT links.product_b, reached FROM reachable JOIN links USING (product_a)
)
SELECT product_a AS product_name, min(reached) AS group_name, count(*) AS group_size, link_count
FROM reachable JOIN (SELECT product_a, count(*) AS link_count FROM links GROUP BY ALL) USING (product_a)
GROUP BY ALL
