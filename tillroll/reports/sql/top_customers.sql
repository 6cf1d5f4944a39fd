SELECT customer_id, total_spent, purchase_count, avg_order_value, preferred_store_type, preferred_payment_method
FROM ${customer_totals}
QUALIFY row_number() OVER (ORDER BY total_spent DESC, customer_id) <= round(0.05 * count(customer_id) OVER ())
ORDER BY total_spent DESC, customer_id
