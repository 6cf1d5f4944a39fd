SELECT if(discount_percent BETWEEN 0 AND 40, format('{}-{}%', upper_end - 10, upper_end), '40%+') AS discount_range,
    avg(transaction_amount) AS avg_transaction_amount, count(*) AS transaction_count,
    sum(transaction_amount)::DECIMAL(20, 2) AS total_revenue
FROM (SELECT *, 10 * greatest(ceil(discount_percent / 10), 1)::INTEGER AS upper_end FROM ${clean_sales})
GROUP BY ALL
ORDER BY discount_range
