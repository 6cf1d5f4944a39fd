SELECT discount_tier, avg(paid) AS avg_revenue_after_discount, count(*) AS transaction_count
FROM ${tiered_sales}
GROUP BY ALL
ORDER BY avg_revenue_after_discount DESC, discount_tier
