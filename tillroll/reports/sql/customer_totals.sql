SELECT customer_id,
    count(*) AS purchase_frequency,
    count(transaction_id) AS purchase_count,
    count(transaction_amount) AS amount_count,
    sum(transaction_amount)::DECIMAL(20, 2) AS total_spent,
    total_spent * 100 / (100 * amount_count) AS avg_spend,
    (round(total_spent * 100 / amount_count) / 100)::DECIMAL(10, 2) AS avg_order_value,
    sum(loyalty_points) / count(*) AS avg_loyalty_points,
    min(transaction_date) AS first_purchase_date,
    max(transaction_date) AS last_purchase_date,
    max(discount_percent) AS largest_discount,
    count(*) FILTER (return_flag = 1) AS total_returns,
    count(*) FILTER (discount_percent > 50) AS high_discount_orders,
    max(store_type) AS preferred_store_type,
    max(payment_method) AS preferred_payment_method,
    any_value(customer_segment) AS frequency_segment
FROM ${clean_sales}
GROUP BY customer_id
