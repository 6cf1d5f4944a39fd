-- The 90th percentile in decimals: the two amounts around its position, weighted by their nearness to it.
SELECT sum(transaction_amount * (10 - tenths_away) * 0.1)
FROM (
    SELECT transaction_amount,
        abs(10 * (row_number() OVER (ORDER BY transaction_amount) - 1) - 9 * (count(*) OVER () - 1)) AS tenths_away
    FROM sales_data
    WHERE transaction_amount IS NOT NULL
)
WHERE tenths_away < 10
