SELECT shipping_cost_category, avg_order_value FROM ${orders_by_shipping_band}
