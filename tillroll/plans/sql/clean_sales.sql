WITH featured AS (
    WITH sales_data AS (
        WITH sales_data AS (
            WITH sales_data AS (
                WITH sales_data AS ${surviving_sales}
                SELECT * FROM ${prepared_sales}
            )
            SELECT * FROM ${flag_high_value_orders}
        )
        SELECT * FROM ${add_frequency_segment}
    )
    SELECT * FROM ${add_lifetime_value}
)
SELECT transaction_id, customer_id, transaction_date, transaction_amount, payment_method, quantity,
    discount_percent, city, store_type, customer_age, ifnull(customer_age, ${mean_age}) AS imputed_customer_age,
    customer_gender, loyalty_points, product_name, ifnull(region, ${donor_region}) AS region, return_flag,
    feedback_score, shipping_cost, delivery_time_days, is_promotional, net_revenue, high_value_order,
    customer_segment, customer_lifetime_value, high_discount_flag, basket_id
FROM featured
