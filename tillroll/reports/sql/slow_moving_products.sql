SELECT product_name, sum(quantity)::BIGINT AS total_sold, count(transaction_id) AS total_transactions
FROM ${clean_sales}
GROUP BY product_name
QUALIFY total_sold * sum(count(quantity)) OVER () < sum(total_sold) OVER ()
ORDER BY total_sold, product_name
LIMIT 10
