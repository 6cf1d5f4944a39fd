SELECT product_name,
    count(*) AS total_orders,
    count(*) FILTER (return_flag = 1) AS total_returns,
    ifnull(sum(net_revenue), 0)::DECIMAL(20, 2) AS total_net_revenue,
    ifnull(sum(net_revenue) FILTER (return_flag = 1), 0)::DECIMAL(20, 2) AS refunded_revenue,
    (total_net_revenue - refunded_revenue)::DECIMAL(20, 2) AS retained_revenue,
    if(total_net_revenue > 0, round(refunded_revenue * 1000000 / (total_net_revenue * 100)) / 100, NULL)::DECIMAL(20, 2)
        AS refund_percentage
FROM ${clean_sales}
GROUP BY product_name
