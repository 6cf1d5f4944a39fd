SELECT if(
        shipping_cost < 50, 'Low Shipping Cost', if(shipping_cost <= 100, 'Medium Shipping Cost', 'High Shipping Cost')
    ) AS shipping_cost_category,
    count(transaction_id) AS total_orders,
    (round(avg(transaction_amount * 100)) / 100)::DECIMAL(10, 2) AS avg_order_value
FROM ${clean_sales}
GROUP BY ALL
