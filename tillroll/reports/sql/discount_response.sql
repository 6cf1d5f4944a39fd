SELECT discount_percent, sum(transaction_amount)::DECIMAL(20, 2) AS total_revenue,
    count(transaction_id) AS total_orders,
    (round(avg(transaction_amount * 100)) / 100)::DECIMAL(10, 2) AS avg_order_value
FROM ${clean_sales}
GROUP BY ALL
ORDER BY discount_percent
