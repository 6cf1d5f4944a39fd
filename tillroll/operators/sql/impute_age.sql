SELECT *,
    ifnull(customer_age, ${mean_age}) AS imputed_customer_age,
    ifnull(customer_age, (SELECT round(median(customer_age))::INTEGER FROM sales_data)) AS median_imputed_age
FROM sales_data
