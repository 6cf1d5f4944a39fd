SELECT customer_age, customer_gender, count(*) AS customer_count
FROM ${clean_sales}
GROUP BY ALL
ORDER BY customer_age, customer_gender
