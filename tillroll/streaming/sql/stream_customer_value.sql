SELECT customer_id,
    count(transaction_id) AS purchase_count,
    sum(transaction_amount)::DECIMAL(20, 2) AS customer_lifetime_value,
    max(transaction_date)::DATE AS last_purchase_date,
    CASE WHEN purchase_count < 3 THEN 'One-Time' WHEN purchase_count < 10 THEN 'Regular' ELSE 'Loyal' END
        AS customer_segment
FROM (SELECT * FROM ${surviving_sales} UNION ALL BY NAME SELECT * FROM ${feed_messages})
WHERE customer_id IS NOT NULL
GROUP BY customer_id
