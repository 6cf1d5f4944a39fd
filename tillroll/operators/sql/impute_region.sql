SELECT * REPLACE (ifnull(region, ${donor_region}) AS region) FROM sales_data
