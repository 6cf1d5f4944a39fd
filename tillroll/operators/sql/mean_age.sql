SELECT round(sum(customer_age) / count(customer_age))::INTEGER FROM sales_data
