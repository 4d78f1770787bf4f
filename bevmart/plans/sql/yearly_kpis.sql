SELECT year, CAST(count(*) AS BIGINT) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
    CAST(coalesce(sum(liters), 0) AS DECIMAL(38,3)) AS liters, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount,
    CAST(count(DISTINCT CASE WHEN customer_key <> -1 THEN customer_key END) AS BIGINT) AS active_customers,
    CAST(count(DISTINCT CASE WHEN employee_key <> -1 THEN employee_key END) AS BIGINT) AS active_sellers,
    CAST(count(DISTINCT CASE WHEN product_key <> -1 THEN product_key END) AS BIGINT) AS active_products
FROM star WHERE sale_date IS NOT NULL GROUP BY year
