SELECT customer_gender, count(transaction_id) AS total_transactions,
    sum(transaction_amount)::DECIMAL(20, 2) AS total_sales
FROM ${clean_sales}
GROUP BY ALL
