SELECT if(is_high, 'High Loyalty', 'Low Loyalty') AS loyalty_category, count(transaction_id) AS total_transactions,
    (round(avg(transaction_amount * 100)) / 100)::DECIMAL(10, 2) AS avg_order_value
FROM (SELECT *, loyalty_points * count(*) OVER () >= sum(loyalty_points) OVER () AS is_high FROM ${clean_sales})
GROUP BY ALL
