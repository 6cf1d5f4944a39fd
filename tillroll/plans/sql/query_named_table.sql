SELECT customer_segment, high_value_order, high_discount_flag, is_promotional, count(*) AS row_count,
    count(DISTINCT customer_id) AS customer_count, sum(transaction_amount)::DECIMAL(20, 2) AS total_amount,
    sum(net_revenue)::DECIMAL(20, 2) AS total_net_revenue
FROM ${clean_sales}
GROUP BY ALL
