SELECT * FROM sales_data
QUALIFY transaction_id IS NULL OR count(*) OVER (PARTITION BY transaction_id) = 1
