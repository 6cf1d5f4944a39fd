SELECT region, sum(delivery_time_days) / count(*) AS avg_delivery_days,
    (round(100 * sum(feedback_score) / count(*)) / 100)::DECIMAL(12, 2) AS avg_feedback_score
FROM ${clean_sales}
GROUP BY ALL
ORDER BY avg_delivery_days DESC, region
LIMIT 10
