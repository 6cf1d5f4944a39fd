SELECT customer_id, purchase_count AS total_transactions, total_spent, total_returns, high_discount_orders
FROM ${customer_totals}
WHERE total_returns > 5 OR high_discount_orders > 3
ORDER BY total_spent DESC, customer_id
