WITH methods AS (
    SELECT customer_id, payment_method AS usual_payment_method
    FROM ${clean_sales}
    GROUP BY customer_id, payment_method
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, payment_method) = 1
), segments AS (
    SELECT customer_id, customer_segment AS value_segment FROM ${customer_value_segments}
)
SELECT customer_id, purchase_count, total_spent, first_purchase_date, last_purchase_date, usual_payment_method,
    frequency_segment, value_segment,
    customer_id IN (SELECT customer_id FROM ${top_customers}) IS TRUE AS is_top,
    customer_id IN (SELECT customer_id FROM ${churned_customers}) IS TRUE AS is_churned,
    customer_id IN (SELECT customer_id FROM ${suspicious_customers}) IS TRUE AS is_suspicious
FROM ${customer_totals} JOIN methods USING (customer_id) JOIN segments USING (customer_id)
