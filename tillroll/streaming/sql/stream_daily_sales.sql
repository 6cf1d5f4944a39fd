SELECT transaction_date::DATE AS transaction_date,
    sum(transaction_amount)::DECIMAL(20, 2) AS daily_sales,
    count(*) AS total_orders,
    count(*) FILTER (returned = 'Yes') AS total_returns
FROM ${feed_messages}
GROUP BY 1
