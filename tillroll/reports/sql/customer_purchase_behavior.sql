SELECT customer_id, purchase_frequency, avg_spend
FROM ${customer_totals}
ORDER BY purchase_frequency DESC, avg_spend DESC, customer_id
