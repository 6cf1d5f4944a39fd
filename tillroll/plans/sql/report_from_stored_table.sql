SELECT customer_id, max(transaction_date) AS last_purchase_date,
    sum(transaction_amount)::DECIMAL(20, 2) AS total_spent, count(transaction_id) AS total_orders,
    max(discount_percent) AS last_discount_used
FROM ${refresh_cleaned_sales}
GROUP BY customer_id
HAVING last_purchase_date < DATE '2024-09-30'
