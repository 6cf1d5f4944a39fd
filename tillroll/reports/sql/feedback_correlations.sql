SELECT nullif(corr(shipping_cost, feedback_score), 'NaN') AS shipping_cost_feedback_correlation,
    nullif(corr(delivery_time_days, feedback_score), 'NaN') AS delivery_time_feedback_correlation
FROM ${clean_sales}
