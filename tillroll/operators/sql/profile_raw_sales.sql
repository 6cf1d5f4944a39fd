WITH cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM sales_data) ON COLUMNS(*) INTO NAME column_name VALUE cell
), counts AS (
    SELECT column_name, cell, count(*) AS copies FROM cells GROUP BY ALL
)
SELECT column_name,
    (SELECT count(*) FROM sales_data) AS row_count,
    (SELECT count(*) FROM sales_data) - ifnull(sum(copies), 0)::BIGINT AS null_count,
    ifnull(sum(copies) FILTER (trim(cell, ' ') = ''), 0)::BIGINT AS blank_count,
    count(cell) AS distinct_count,
    ifnull(max(copies), 0) AS top_count
FROM (DESCRIBE sales_data) LEFT JOIN counts USING (column_name)
GROUP BY column_name
