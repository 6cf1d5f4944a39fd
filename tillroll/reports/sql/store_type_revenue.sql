SELECT store_type, sum(transaction_amount)::DECIMAL(20, 2) AS total_revenue
FROM ${clean_sales}
GROUP BY ALL
