SELECT source_table, CAST(sum(n) AS BIGINT) AS lines,
    CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeated_groups,
    CAST(sum(n) - count(*) AS BIGINT) AS extra_copies
FROM (
    SELECT 'history_sales' AS source_table, count(*) AS n FROM history_sales GROUP BY order_id, sale_date, customer_id, employee_id, product_id, quantity
    UNION ALL
    SELECT 'current_bills', count(*) FROM current_bills GROUP BY bill_id, billed_at, client_id, seller_id, item_id, units, synced_at
) GROUP BY source_table
