WITH report_rows (report, label, figures) AS (
    SELECT 'revenue_summary', 'all', MAP {
        'total_revenue': total_revenue, 'total_transactions': total_transactions,
        'avg_order_value': avg_order_value, 'avg_discount_applied': avg_discount_applied
    } FROM ${revenue_summary}
    UNION ALL
    SELECT 'return_rate', 'all', MAP {
        'total_returns': total_returns, 'total_orders': total_orders, 'return_percentage': return_percentage
    } FROM ${return_rate}
    UNION ALL
    SELECT 'top_payment_method', payment_method, MAP {'payment_count': payment_count} FROM ${top_payment_method}
    UNION ALL
    SELECT 'top_store_type', store_type, MAP {'store_count': store_count} FROM ${top_store_type}
    UNION ALL
    SELECT 'top_cities_by_revenue', city, MAP {'total_sales': total_sales} FROM ${top_cities_by_revenue}
    UNION ALL
    SELECT 'top_products_by_units', product_name, MAP {'total_units_sold': total_units_sold}
    FROM ${top_products_by_units}
    UNION ALL
    SELECT 'daily_sales', transaction_date::VARCHAR, MAP {'daily_sales': daily_sales} FROM ${daily_sales}
    UNION ALL
    SELECT 'discount_impact', discount_category, MAP {'total_sales': total_sales} FROM ${discount_impact}
    UNION ALL
    SELECT 'sales_by_gender', customer_gender,
        MAP {'total_transactions': total_transactions, 'total_sales': total_sales}
    FROM ${sales_by_gender}
    UNION ALL
    SELECT 'sales_by_age_group', age_group, MAP {'total_transactions': total_transactions, 'total_sales': total_sales}
    FROM ${sales_by_age_group}
    UNION ALL
    SELECT 'order_value_by_shipping_band', shipping_cost_category, MAP {'avg_order_value': avg_order_value}
    FROM ${order_value_by_shipping_band}
)
SELECT report, label, unnest(map_keys(figures)) AS measure, unnest(map_values(figures))::DECIMAL(20, 2) AS figure
FROM report_rows
