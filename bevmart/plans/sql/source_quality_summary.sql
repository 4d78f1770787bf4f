SELECT source_table, outcome, CAST(count(*) AS BIGINT) AS rows FROM (
    SELECT 'customer_feed' AS source_table, coalesce(reason, 'valid') AS outcome FROM docs
    UNION ALL SELECT 'stock_text', outcome FROM stock_classified
    UNION ALL SELECT 'staff_sheet', CASE WHEN employee_id IS NULL THEN 'junk' ELSE 'kept' END FROM staff_sheet
    UNION ALL SELECT 'history_sales', 'loaded' FROM history_sales
    UNION ALL SELECT 'current_bills', 'loaded' FROM current_bills
) GROUP BY ALL
