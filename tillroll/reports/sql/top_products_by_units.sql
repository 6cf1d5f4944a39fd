SELECT product_name, total_quantity AS total_units_sold
FROM ${product_units}
ORDER BY total_units_sold DESC, product_name
LIMIT 5
