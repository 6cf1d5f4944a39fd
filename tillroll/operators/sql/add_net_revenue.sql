SELECT *,
    try_cast(round(transaction_amount::DECIMAL(24, 2) * (100 - discount_percent) * 0.01, 2) AS DECIMAL(10, 2))
        AS net_revenue
FROM sales_data
