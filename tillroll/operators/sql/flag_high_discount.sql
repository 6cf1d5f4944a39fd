SELECT *, if(discount_percent >= 20, 1, 0) AS high_discount_flag FROM sales_data
