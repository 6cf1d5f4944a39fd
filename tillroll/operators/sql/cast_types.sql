WITH texts AS (
    SELECT *,
        nullif(trim(transaction_date, ' '), '') AS date_text,
        nullif(trim(transaction_amount, ' '), '') AS amount_text,
        nullif(trim(discount_percent, ' '), '') AS discount_text,
        nullif(trim(customer_age, ' '), '') AS age_text,
        nullif(trim(shipping_cost, ' '), '') AS shipping_text,
        nullif(trim(delivery_time_days, ' '), '') AS days_text,
        nullif(trim(is_promotional, ' '), '') AS promotion_text
    FROM sales_untyped
), converted AS (
    SELECT * REPLACE (
        try_cast(regexp_extract(date_text, '^(\d{4}-\d\d-\d\d)([ T]([01]\d|2[0-3])(:[0-5]\d){2})?$', 1) AS DATE)
            AS transaction_date,
        try_cast(regexp_extract(amount_text, '^[+-]?\d+(\.\d+)?$') AS DECIMAL(10, 2)) AS transaction_amount,
        try_cast(regexp_extract(discount_text, '^[+-]?\d+(\.\d+)?$') AS DECIMAL(5, 2)) AS discount_percent,
        try_cast(regexp_extract(age_text, '^([+-]?\d+)(\.0+)?$', 1) AS INTEGER) AS customer_age,
        try_cast(regexp_extract(shipping_text, '^[+-]?\d+(\.\d+)?$') AS DECIMAL(10, 2)) AS shipping_cost,
        try_cast(regexp_extract(days_text, '^([+-]?\d+)(\.0+)?$', 1) AS INTEGER) AS delivery_time_days,
        CASE
            WHEN lower(promotion_text) IN ('yes', 'true', '1') THEN 1
            WHEN lower(promotion_text) IN ('no', 'false', '0') THEN 0
        END AS is_promotional
    )
    FROM texts
)
SELECT * EXCLUDE (date_text, amount_text, discount_text, age_text, shipping_text, days_text, promotion_text),
    (
        list_count([date_text, amount_text, discount_text, age_text, shipping_text, days_text, promotion_text])
        - list_count([
            year(transaction_date), transaction_amount, discount_percent, customer_age, shipping_cost,
            delivery_time_days, is_promotional
        ])
    )::INTEGER AS invalid_values
FROM converted
