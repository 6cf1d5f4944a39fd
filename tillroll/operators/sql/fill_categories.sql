SELECT * REPLACE (
    ifnull(payment_method, 'Unknown') AS payment_method,
    ifnull(city, 'Unknown') AS city,
    ifnull(store_type, 'Unknown') AS store_type,
    ifnull(customer_gender, 'Unknown') AS customer_gender,
    ifnull(product_name, 'Unknown') AS product_name
)
FROM sales_data
