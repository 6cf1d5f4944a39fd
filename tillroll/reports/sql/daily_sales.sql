SELECT transaction_date, sum(transaction_amount)::DECIMAL(20, 2) AS daily_sales
FROM ${clean_sales}
GROUP BY ALL
ORDER BY transaction_date
