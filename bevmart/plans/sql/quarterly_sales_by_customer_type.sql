SELECT CAST(date_trunc('quarter', sale_date) AS DATE) AS quarter_start, customer_type,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount,
    CAST(coalesce(sum(liters), 0) AS DECIMAL(38,3)) AS liters,
    CAST(count(DISTINCT CASE WHEN customer_key <> -1 THEN customer_key END) AS BIGINT) AS customers
FROM star WHERE sale_date IS NOT NULL GROUP BY ALL
