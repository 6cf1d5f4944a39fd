SELECT * FROM sales_data
QUALIFY transaction_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY transaction_date, customer_id, transaction_amount, payment_method, quantity, discount_percent, city,
        store_type, customer_age, customer_gender, loyalty_points, product_name, region, returned, feedback_score,
        shipping_cost, delivery_time_days, is_promotional, basket_id
)
