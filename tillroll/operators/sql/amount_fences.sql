-- In cents, quartiles and fences are multiples of 1/8, which doubles hold exactly.
SELECT quartiles[1] - 1.5 * (quartiles[2] - quartiles[1]) AS low_cents,
    quartiles[2] + 1.5 * (quartiles[2] - quartiles[1]) AS high_cents
FROM (SELECT quantile_cont((transaction_amount * 100)::BIGINT, [0.25, 0.75]) AS quartiles FROM sales_data)
