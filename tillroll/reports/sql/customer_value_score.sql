SELECT customer_id, total_spent AS total_spend, purchase_frequency, avg_loyalty_points,
    total_spent::DOUBLE * purchase_frequency * (1 + avg_loyalty_points / 1000) AS daily_customer_value
FROM ${customer_totals}
WHERE customer_id IS NOT NULL
ORDER BY daily_customer_value DESC, customer_id
