SELECT source_system, key_name, CAST(count(*) AS BIGINT) AS lines,
    CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_ids,
    CAST(count(*) FILTER (WHERE id IS NOT NULL AND NOT known) AS BIGINT) AS orphan_ids,
    CAST(count(DISTINCT CASE WHEN id IS NOT NULL AND NOT known THEN id END) AS BIGINT) AS distinct_orphans
FROM (
    SELECT source_system, 'customer' AS key_name, customer_id AS id,
        customer_id IN (SELECT customer_key FROM dim_customer) AS known FROM lines
    UNION ALL SELECT source_system, 'employee', employee_id, employee_id IN (SELECT employee_key FROM dim_employee) FROM lines
    UNION ALL SELECT source_system, 'product', product_id, product_id IN (SELECT product_key FROM dim_product) FROM lines
) GROUP BY source_system, key_name
