SELECT *,
    if(customer_id IS NULL, NULL, sum(transaction_amount) OVER (PARTITION BY customer_id))::DECIMAL(20, 2)
        AS customer_lifetime_value
FROM sales_data
