SELECT sum(transaction_amount)::DECIMAL(20, 2) AS total_revenue,
    count(transaction_id) AS total_transactions,
    (round(total_revenue * 100 / nullif(total_transactions, 0)) / 100)::DECIMAL(20, 2) AS avg_order_value,
    (round(avg(discount_percent * 100)) / 100)::DECIMAL(5, 2) AS avg_discount_applied
FROM ${clean_sales}
