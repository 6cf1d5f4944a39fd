-- The steps that look at one row only. Each reads the result of the one before as sales_data.
WITH sales_data AS (
    WITH sales_data AS (
        WITH sales_data AS (
            WITH sales_data AS ${fill_categories}
            SELECT * FROM ${fill_numerics}
        )
        SELECT * FROM ${flag_returns}
    )
    SELECT * FROM ${add_net_revenue}
)
SELECT * REPLACE (transaction_date::DATE AS transaction_date, is_promotional::INTEGER AS is_promotional)
FROM ${flag_high_discount}
