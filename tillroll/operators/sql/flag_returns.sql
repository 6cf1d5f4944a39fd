SELECT * RENAME (returned AS return_flag)
FROM (SELECT * REPLACE (if(returned = 'Yes', 1, 0) AS returned) FROM sales_data)
