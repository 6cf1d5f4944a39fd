WITH running AS (
    SELECT customer_id, message_id,
        count(*) FILTER (returned = 'Yes') OVER so_far AS returns,
        count(*) FILTER (discount_percent > 50) OVER so_far AS deep_discounts
    FROM ${feed_messages}
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY message_id)
)
SELECT customer_id, max(returns) AS total_returns, max(deep_discounts) AS high_discount_orders,
    min(message_id) AS flagged_message_id
FROM running
WHERE returns > 5 OR deep_discounts > 3
GROUP BY customer_id
