SELECT product_name, sum(discount_percent * 100) / (100 * count(discount_percent)) AS avg_discount
FROM ${clean_sales}
GROUP BY ALL
ORDER BY avg_discount DESC, product_name
