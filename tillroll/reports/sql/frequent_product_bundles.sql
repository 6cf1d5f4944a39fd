WITH RECURSIVE lines AS ${basket_products},
total AS (SELECT count(DISTINCT basket_id) AS baskets FROM lines),
bundles AS (
    SELECT []::VARCHAR[] AS products, list(DISTINCT basket_id) AS holders FROM lines
    UNION ALL
    SELECT list_append(products, product_name), list(basket_id)
    FROM (SELECT products, unnest(holders) AS basket_id FROM bundles) JOIN lines USING (basket_id)
    WHERE len(products) = 0 OR product_name > products[-1]
    GROUP BY products, product_name
    HAVING count(*) >= 5 AND 1000 * count(*) >= (SELECT baskets FROM total)
)
SELECT products, len(products)::INTEGER AS bundle_size, len(holders) AS basket_count,
    basket_count / (SELECT baskets FROM total) AS support
FROM bundles
WHERE bundle_size > 1
