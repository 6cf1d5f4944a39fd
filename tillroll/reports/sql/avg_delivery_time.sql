SELECT sum(delivery_time_days) / count(*) AS avg_delivery_time FROM ${clean_sales}
