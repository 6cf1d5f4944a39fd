WITH age_groups (youngest, oldest) AS (VALUES (18, 25), (26, 35), (36, 45), (46, 60))
SELECT ifnull(youngest || '-' || oldest, '60+') AS age_group, count(transaction_id) AS total_transactions,
    sum(transaction_amount)::DECIMAL(20, 2) AS total_sales
FROM ${clean_sales} LEFT JOIN age_groups ON customer_age BETWEEN youngest AND oldest
GROUP BY ALL
ORDER BY age_group
