SELECT *, if(transaction_amount >= ${high_value_threshold}, 1, 0) AS high_value_order FROM sales_data
