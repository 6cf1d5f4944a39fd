WITH spellings AS (
    SELECT column_name, spelling, count(*) AS row_count,
        trim(regexp_replace(nfc_normalize(spelling), '[\p{Z}\t-\r\x85]+', ' ', 'g'), ' ') AS tidied
    FROM (
        UNPIVOT sales_data ON payment_method, city, store_type, customer_gender, product_name, region, returned
        INTO NAME column_name VALUE spelling
    )
    GROUP BY column_name, spelling
), votes AS (
    SELECT *, sum(row_count) OVER (PARTITION BY column_name, tidied) AS tidied_rows FROM spellings
)
SELECT column_name, spelling,
    nullif(first(tidied) OVER (PARTITION BY column_name, lower(tidied) ORDER BY tidied_rows DESC, tidied), '')
        AS standard_spelling,
    row_count
FROM votes
