WITH totals (report, row_count, total) AS (
    SELECT 'top_customers', count(*), sum(total_spent) FROM ${top_customers}
    UNION ALL SELECT 'churned_customers', count(*), sum(total_spent) FROM ${churned_customers}
    UNION ALL SELECT 'discount_response', count(*), sum(total_revenue) FROM ${discount_response}
    UNION ALL SELECT 'product_pairs', count(*), sum(frequency::DECIMAL(20, 2)) FROM ${product_pairs}
    UNION ALL SELECT 'suspicious_customers', count(*), sum(total_spent) FROM ${suspicious_customers}
    UNION ALL SELECT 'discount_cannibalization', count(*), sum(total_sales) FROM ${discount_cannibalization}
)
SELECT report, row_count, total::DECIMAL(20, 2) AS control_total FROM totals
