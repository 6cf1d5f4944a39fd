SELECT payment_method, count(*) AS payment_count
FROM ${clean_sales}
GROUP BY ALL
ORDER BY payment_count DESC, payment_method
LIMIT 1
