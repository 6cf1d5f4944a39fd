SELECT date_trunc('month', transaction_date)::DATE AS sale_month,
    count(*) AS row_count,
    sum(transaction_amount)::DECIMAL(20, 2) AS total_amount,
    sum(net_revenue)::DECIMAL(20, 2) AS total_net_revenue
FROM ${clean_sales}
GROUP BY ALL
