SELECT feedback_score, count(*) AS row_count
FROM ${clean_sales}
GROUP BY ALL
ORDER BY feedback_score
