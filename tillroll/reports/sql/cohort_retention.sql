WITH dated AS (
    SELECT *, CASE WHEN year(transaction_date) > 2000 THEN date_trunc('month', transaction_date)::DATE END AS sale_month,
        min(sale_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM ${clean_sales}
    WHERE customer_id IS NOT NULL
), sized AS (
    SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY cohort_month) AS cohort_size FROM dated
)
SELECT cohort_month, date_diff('month', cohort_month, sale_month)::INTEGER AS months_since_first,
    count(DISTINCT customer_id) AS active_customers, sum(transaction_amount)::DECIMAL(20, 2) AS total_revenue,
    cohort_size, active_customers / cohort_size AS retention
FROM sized
GROUP BY cohort_month, months_since_first, cohort_size
