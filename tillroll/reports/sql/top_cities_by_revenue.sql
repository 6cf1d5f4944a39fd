SELECT city, total_revenue AS total_sales
FROM ${city_revenue}
ORDER BY total_sales DESC, city
LIMIT 5
