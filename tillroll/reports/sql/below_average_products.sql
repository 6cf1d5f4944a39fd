SELECT product_name, sum(quantity)::BIGINT AS total_sold, count(transaction_id) AS total_transactions,
    max(transaction_date) AS last_sale_date
FROM ${clean_sales}
GROUP BY product_name
QUALIFY total_sold * count(total_sold) OVER () < sum(total_sold) OVER ()
