SELECT sum(shipping_cost) / count(*) AS avg_shipping_cost FROM ${clean_sales}
