SELECT region, product_name, sum(transaction_amount)::DECIMAL(20, 2) AS total_revenue
FROM ${clean_sales}
GROUP BY ALL
ORDER BY region, total_revenue DESC, product_name
