SELECT CAST(date_trunc('month', movement_date) AS DATE) AS month, product_key,
    CAST(count(*) AS BIGINT) AS entries, CAST(sum(quantity) AS BIGINT) AS units FROM fact_stock GROUP BY ALL
