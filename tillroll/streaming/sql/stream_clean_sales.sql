WITH fences AS (WITH sales_data AS ${drop_duplicate_transactions} SELECT * FROM ${amount_fences}),
high_value AS (WITH sales_data AS ${surviving_sales} SELECT * FROM ${high_value_threshold}),
messages AS (WITH sales_data AS ${feed_messages} SELECT * FROM ${prepared_sales})
SELECT message_id, sent_at, transaction_id, customer_id, transaction_date, transaction_amount, payment_method,
    quantity, discount_percent, city, store_type, customer_age,
    ifnull(customer_age, ${mean_age}) AS imputed_customer_age, customer_gender, loyalty_points, product_name,
    ifnull(region, ${donor_region}) AS region, return_flag, feedback_score, shipping_cost, delivery_time_days,
    is_promotional, net_revenue, if(transaction_amount >= (SELECT * FROM high_value), 1, 0) AS high_value_order,
    high_discount_flag, basket_id,
    if(transaction_amount * 100 NOT BETWEEN (SELECT low_cents FROM fences) AND (SELECT high_cents FROM fences), 1, 0)
        AS outlier_flag
FROM messages
