SELECT DISTINCT basket_id, product_name
FROM ${clean_sales}
WHERE basket_id IS NOT NULL AND product_name <> 'Unknown'
