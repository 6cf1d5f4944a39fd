SELECT * REPLACE (
    ifnull(loyalty_points, 0) AS loyalty_points,
    ifnull(feedback_score, 0) AS feedback_score,
    ifnull(shipping_cost, 0.00) AS shipping_cost,
    ifnull(delivery_time_days, 0) AS delivery_time_days
)
FROM sales_data
