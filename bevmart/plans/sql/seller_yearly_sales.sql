SELECT employee_key, year, CAST(count(*) AS BIGINT) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount,
    CAST(count(DISTINCT CASE WHEN customer_key <> -1 THEN customer_key END) AS BIGINT) AS customers
FROM star WHERE sale_date IS NOT NULL AND employee_key <> -1 GROUP BY ALL
