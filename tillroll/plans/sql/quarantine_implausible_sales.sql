SELECT *, list_filter([
    CASE WHEN customer_age NOT BETWEEN 1 AND 119 THEN 'customer_age' END,
    CASE WHEN delivery_time_days < 0 THEN 'delivery_time_days' END,
    CASE WHEN discount_percent NOT BETWEEN 0 AND 100 THEN 'discount_percent' END,
    CASE WHEN feedback_score NOT BETWEEN 1 AND 5 THEN 'feedback_score' END,
    CASE WHEN loyalty_points < 0 THEN 'loyalty_points' END,
    CASE WHEN shipping_cost < 0 THEN 'shipping_cost' END,
    CASE WHEN transaction_date::DATE NOT BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' THEN 'transaction_date' END
], lambda name: name IS NOT NULL) AS failed_columns
FROM sales_data
WHERE len(failed_columns) > 0
