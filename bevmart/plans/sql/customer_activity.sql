SELECT month, customer_type, CAST(count(DISTINCT customer_key) AS BIGINT) AS active_customers,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
    coalesce(sum(quantity), 0) / count(DISTINCT customer_key) AS units_per_customer
FROM star WHERE sale_date IS NOT NULL AND customer_key <> -1 GROUP BY ALL
