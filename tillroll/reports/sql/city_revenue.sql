SELECT city, sum(transaction_amount)::DECIMAL(20, 2) AS total_revenue
FROM ${clean_sales}
GROUP BY ALL
ORDER BY total_revenue DESC, city
