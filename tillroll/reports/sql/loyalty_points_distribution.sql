SELECT loyalty_points, count(*) AS customer_count
FROM ${clean_sales}
GROUP BY ALL
ORDER BY loyalty_points
