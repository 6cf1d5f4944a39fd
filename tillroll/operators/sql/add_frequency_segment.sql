SELECT * EXCLUDE (purchases),
    CASE WHEN customer_id IS NULL OR purchases < 3 THEN 'One-Time' WHEN purchases < 10 THEN 'Regular' ELSE 'Loyal' END
        AS customer_segment
FROM (SELECT *, count(transaction_id) OVER (PARTITION BY customer_id) AS purchases FROM sales_data)
