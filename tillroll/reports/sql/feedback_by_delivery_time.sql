SELECT delivery_time_days, sum(feedback_score) / count(*) AS avg_feedback_score
FROM ${clean_sales}
GROUP BY ALL
ORDER BY delivery_time_days
