WITH tested AS (
    SELECT *,
        total_spent * sum(amount_count) OVER ()::BIGINT > sum(total_spent) OVER () AS spends_much,
        purchase_frequency * count(*) OVER () > sum(purchase_frequency) OVER () AS buys_often
    FROM ${customer_totals}
)
SELECT customer_id, total_spent AS total_spend, purchase_frequency,
    if(spends_much, if(buys_often, 'High Value', 'High Spender'), if(buys_often, 'Frequent Buyer', 'Low Value'))
        AS customer_segment
FROM tested
WHERE customer_id IS NOT NULL
ORDER BY total_spend DESC, customer_id
