SELECT if(discount_percent > 0, 'Discounted', 'Non-Discounted') AS sale_type,
    sum(transaction_amount)::DECIMAL(20, 2) AS total_sales, count(transaction_id) AS total_transactions
FROM ${clean_sales}
GROUP BY ALL
