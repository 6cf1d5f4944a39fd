SELECT if(discount_percent > 0, 'With Discount', 'Without Discount') AS discount_category,
    sum(transaction_amount)::DECIMAL(20, 2) AS total_sales
FROM ${clean_sales}
GROUP BY ALL
