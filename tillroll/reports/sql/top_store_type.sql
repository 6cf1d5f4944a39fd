SELECT store_type, count(*) AS store_count
FROM ${clean_sales}
GROUP BY ALL
ORDER BY store_count DESC, store_type
LIMIT 1
