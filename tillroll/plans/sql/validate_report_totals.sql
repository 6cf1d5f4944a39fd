WITH totals (report, row_count, total) AS (
    SELECT 'daily_sales', count(*), sum(daily_sales) FROM ${daily_sales}
    UNION ALL SELECT 'discount_impact', count(*), sum(total_sales) FROM ${discount_impact}
    UNION ALL SELECT 'sales_by_gender', count(*), sum(total_sales) FROM ${sales_by_gender}
    UNION ALL SELECT 'sales_by_age_group', count(*), sum(total_sales) FROM ${sales_by_age_group}
    UNION ALL SELECT 'product_revenue', count(*), sum(total_revenue) FROM ${product_revenue}
    UNION ALL SELECT 'region_revenue', count(*), sum(total_revenue) FROM ${region_revenue}
    UNION ALL SELECT 'region_product_revenue', count(*), sum(total_revenue) FROM ${region_product_revenue}
    UNION ALL SELECT 'region_store_product_revenue', count(*), sum(total_revenue) FROM ${region_store_product_revenue}
    UNION ALL SELECT 'store_type_revenue', count(*), sum(total_revenue) FROM ${store_type_revenue}
    UNION ALL SELECT 'city_revenue', count(*), sum(total_revenue) FROM ${city_revenue}
    UNION ALL SELECT 'payment_method_revenue', count(*), sum(total_revenue) FROM ${payment_method_revenue}
    UNION ALL SELECT 'discount_response', count(*), sum(total_revenue) FROM ${discount_response}
    UNION ALL SELECT 'discount_cannibalization', count(*), sum(total_sales) FROM ${discount_cannibalization}
    UNION ALL SELECT 'discount_range_performance', count(*), sum(total_revenue) FROM ${discount_range_performance}
), compared AS (
    SELECT report, row_count, total::DECIMAL(20, 2) AS report_total,
        (SELECT total_revenue FROM ${revenue_summary}) AS expected_total
    FROM totals
)
SELECT *, report_total IS NOT DISTINCT FROM expected_total AS is_equal FROM compared
