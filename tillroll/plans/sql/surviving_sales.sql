WITH sales_data AS ${drop_duplicate_transactions}
SELECT * FROM ${drop_amount_outliers}
