SELECT DISTINCT * FROM sales_feed
