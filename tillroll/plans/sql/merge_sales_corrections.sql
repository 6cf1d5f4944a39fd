WITH winners AS (
    SELECT * EXCLUDE (issued_at) FROM sales_corrections
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT * FROM sales_data ANTI JOIN winners USING (transaction_id)
UNION ALL BY NAME
SELECT * FROM winners
