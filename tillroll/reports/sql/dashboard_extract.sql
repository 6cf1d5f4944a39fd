SELECT grouping(sale_month, region, store_type, payment_method)::INTEGER AS rolled_up,
    sale_month, region, store_type, payment_method,
    count(*) AS row_count,
    count(*) FILTER (return_flag = 1) AS total_returns,
    sum(transaction_amount)::DECIMAL(20, 2) AS total_revenue,
    sum(net_revenue)::DECIMAL(20, 2) AS total_net_revenue,
    count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS sale_month FROM ${clean_sales})
GROUP BY CUBE (sale_month, region, store_type, payment_method)
HAVING row_count > 0
