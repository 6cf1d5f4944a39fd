SELECT customer_id, last_purchase_date, total_spent, purchase_count AS total_orders,
    largest_discount AS last_discount_used
FROM ${customer_totals}
WHERE last_purchase_date < DATE '2024-06-30'
