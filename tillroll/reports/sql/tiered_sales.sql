SELECT product_name,
    10 * greatest(floor(discount_percent / 10), 0)::INTEGER AS lower_end,
    if(discount_percent < 40, format('{}-{}%', lower_end, lower_end + 10), '40%+') AS discount_tier,
    transaction_amount::DECIMAL(24, 2) * (100 - discount_percent) * 0.01 AS paid
FROM ${clean_sales}
