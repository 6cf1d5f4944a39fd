SELECT count(*) FILTER (return_flag = 1) AS total_returns,
    count(*) AS total_orders,
    (round(10000 * total_returns / nullif(total_orders, 0)) / 100)::DECIMAL(5, 2) AS return_percentage
FROM ${clean_sales}
