WITH sales_data AS (SELECT * EXCLUDE (invalid_values), NULL::BIGINT AS basket_id FROM ${cast_types})
SELECT * EXCLUDE (basket_id) FROM ${clean_sales}
