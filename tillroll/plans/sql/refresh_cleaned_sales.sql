WITH sales_data AS (
    SELECT * FROM sales_data
    UNION ALL
    SELECT * EXCLUDE (message_id, sent_at) FROM ${feed_messages}
)
SELECT * FROM ${clean_sales}
