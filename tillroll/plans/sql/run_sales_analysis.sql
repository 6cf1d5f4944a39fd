SELECT 'clean_sales' AS output_name, count(*) AS row_count FROM ${clean_sales}
UNION ALL SELECT 'age_gender_distribution', count(*) FROM ${age_gender_distribution}
UNION ALL SELECT 'avg_delivery_time', count(*) FROM ${avg_delivery_time}
UNION ALL SELECT 'avg_shipping_cost', count(*) FROM ${avg_shipping_cost}
UNION ALL SELECT 'churned_customers', count(*) FROM ${churned_customers}
UNION ALL SELECT 'city_revenue', count(*) FROM ${city_revenue}
UNION ALL SELECT 'customer_lifespan', count(*) FROM ${customer_lifespan}
UNION ALL SELECT 'customer_purchase_behavior', count(*) FROM ${customer_purchase_behavior}
UNION ALL SELECT 'customer_value_score', count(*) FROM ${customer_value_score}
UNION ALL SELECT 'customer_value_segments', count(*) FROM ${customer_value_segments}
UNION ALL SELECT 'daily_sales', count(*) FROM ${daily_sales}
UNION ALL SELECT 'discount_cannibalization', count(*) FROM ${discount_cannibalization}
UNION ALL SELECT 'discount_impact', count(*) FROM ${discount_impact}
UNION ALL SELECT 'discount_range_performance', count(*) FROM ${discount_range_performance}
UNION ALL SELECT 'discount_response', count(*) FROM ${discount_response}
UNION ALL SELECT 'discount_tier_net_revenue', count(*) FROM ${discount_tier_net_revenue}
UNION ALL SELECT 'feedback_by_delivery_time', count(*) FROM ${feedback_by_delivery_time}
UNION ALL SELECT 'feedback_correlations', count(*) FROM ${feedback_correlations}
UNION ALL SELECT 'feedback_distribution', count(*) FROM ${feedback_distribution}
UNION ALL SELECT 'loyalty_points_distribution', count(*) FROM ${loyalty_points_distribution}
UNION ALL SELECT 'loyalty_split', count(*) FROM ${loyalty_split}
UNION ALL SELECT 'order_value_by_shipping_band', count(*) FROM ${order_value_by_shipping_band}
UNION ALL SELECT 'orders_by_shipping_band', count(*) FROM ${orders_by_shipping_band}
UNION ALL SELECT 'payment_method_revenue', count(*) FROM ${payment_method_revenue}
UNION ALL SELECT 'product_avg_discount', count(*) FROM ${product_avg_discount}
UNION ALL SELECT 'product_pairs', count(*) FROM ${product_pairs}
UNION ALL SELECT 'product_revenue', count(*) FROM ${product_revenue}
UNION ALL SELECT 'product_units', count(*) FROM ${product_units}
UNION ALL SELECT 'region_product_revenue', count(*) FROM ${region_product_revenue}
UNION ALL SELECT 'region_revenue', count(*) FROM ${region_revenue}
UNION ALL SELECT 'region_store_product_revenue', count(*) FROM ${region_store_product_revenue}
UNION ALL SELECT 'return_rate', count(*) FROM ${return_rate}
UNION ALL SELECT 'revenue_summary', count(*) FROM ${revenue_summary}
UNION ALL SELECT 'sales_by_age_group', count(*) FROM ${sales_by_age_group}
UNION ALL SELECT 'sales_by_gender', count(*) FROM ${sales_by_gender}
UNION ALL SELECT 'shipping_feedback_correlation', count(*) FROM ${shipping_feedback_correlation}
UNION ALL SELECT 'slow_moving_products', count(*) FROM ${slow_moving_products}
UNION ALL SELECT 'slowest_delivery_regions', count(*) FROM ${slowest_delivery_regions}
UNION ALL SELECT 'store_type_revenue', count(*) FROM ${store_type_revenue}
UNION ALL SELECT 'suspicious_customers', count(*) FROM ${suspicious_customers}
UNION ALL SELECT 'top_cities_by_revenue', count(*) FROM ${top_cities_by_revenue}
UNION ALL SELECT 'top_customers', count(*) FROM ${top_customers}
UNION ALL SELECT 'top_payment_method', count(*) FROM ${top_payment_method}
UNION ALL SELECT 'top_products_by_units', count(*) FROM ${top_products_by_units}
UNION ALL SELECT 'top_store_type', count(*) FROM ${top_store_type}
