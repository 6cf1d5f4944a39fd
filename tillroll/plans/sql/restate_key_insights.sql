WITH old AS ${publish_key_insights}, new AS (
    WITH sales_data AS (SELECT * EXCLUDE (correction_id) FROM ${merge_sales_corrections})
    SELECT * FROM ${publish_key_insights}
)
SELECT coalesce(old.report, new.report) AS report, coalesce(old.label, new.label) AS label,
    coalesce(old.measure, new.measure) AS measure, old.figure AS old_figure, new.figure AS new_figure,
    (new.figure - old.figure)::DECIMAL(20, 2) AS difference,
    CASE WHEN old.report IS NULL THEN 'added' WHEN new.report IS NULL THEN 'removed'
        WHEN old.figure IS NOT DISTINCT FROM new.figure THEN 'unchanged' ELSE 'changed' END AS status
FROM old FULL JOIN new
    ON old.report = new.report AND old.measure = new.measure AND old.label IS NOT DISTINCT FROM new.label
