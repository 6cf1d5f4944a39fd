SELECT customer_id, purchase_count AS total_orders, total_spent AS total_revenue, avg_order_value,
    (last_purchase_date - first_purchase_date)::INTEGER AS customer_lifespan_days
FROM ${customer_totals}
