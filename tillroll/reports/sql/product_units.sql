SELECT product_name, sum(quantity)::BIGINT AS total_quantity
FROM ${clean_sales}
GROUP BY ALL
ORDER BY total_quantity DESC, product_name
