WITH fences AS ${amount_fences}
SELECT * FROM sales_data
WHERE transaction_amount IS NULL
    OR transaction_amount * 100 BETWEEN (SELECT low_cents FROM fences) AND (SELECT high_cents FROM fences)
