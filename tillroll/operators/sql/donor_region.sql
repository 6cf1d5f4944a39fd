SELECT first(region ORDER BY transaction_id, region)
FROM sales_data
WHERE transaction_id IS NOT NULL AND city IS NOT NULL AND region IS NOT NULL
