SELECT product_name, discount_tier, avg(paid) AS avg_revenue_after_discount, count(*) AS transaction_count,
    count(*) OVER (PARTITION BY product_name)::INTEGER AS tiers_compared
FROM ${tiered_sales}
WHERE paid IS NOT NULL
GROUP BY product_name, discount_tier
HAVING transaction_count >= 30
QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY avg_revenue_after_discount DESC, discount_tier) = 1
