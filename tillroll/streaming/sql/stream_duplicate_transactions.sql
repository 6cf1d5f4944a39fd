WITH stored AS (SELECT transaction_id, count(*) AS copies FROM sales_data GROUP BY ALL)
SELECT transaction_id, count(*) AS message_count, ifnull(max(copies), 0) AS stored_count,
    min(message_id) AS first_message_id, max(message_id) AS last_message_id
FROM ${feed_messages} LEFT JOIN stored USING (transaction_id)
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING message_count + stored_count > 1
