WITH deduplicated AS ${drop_duplicate_transactions},
fences AS (WITH sales_data AS (SELECT * FROM deduplicated) SELECT * FROM ${amount_fences})
SELECT *, 'repeated_id' AS reason FROM (SELECT * FROM sales_data EXCEPT ALL SELECT * FROM deduplicated)
UNION ALL
SELECT *, 'low_outlier' FROM deduplicated WHERE transaction_amount * 100 < (SELECT low_cents FROM fences)
UNION ALL
SELECT *, 'high_outlier' FROM deduplicated WHERE transaction_amount * 100 > (SELECT high_cents FROM fences)
