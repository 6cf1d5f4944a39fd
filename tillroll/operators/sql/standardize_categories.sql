WITH standards AS (SELECT column_name AS name, spelling, standard_spelling AS standard FROM ${standard_spellings})
SELECT * REPLACE (
    (SELECT standard FROM standards WHERE name = 'payment_method' AND spelling = payment_method) AS payment_method,
    (SELECT standard FROM standards WHERE name = 'city' AND spelling = city) AS city,
    (SELECT standard FROM standards WHERE name = 'store_type' AND spelling = store_type) AS store_type,
    (SELECT standard FROM standards WHERE name = 'customer_gender' AND spelling = customer_gender) AS customer_gender,
    (SELECT standard FROM standards WHERE name = 'product_name' AND spelling = product_name) AS product_name,
    (SELECT standard FROM standards WHERE name = 'region' AND spelling = region) AS region,
    (SELECT standard FROM standards WHERE name = 'returned' AND spelling = returned) AS returned
)
FROM sales_data
