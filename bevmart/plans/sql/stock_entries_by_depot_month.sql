SELECT CASE WHEN strpos(file_name, '/') > 0 THEN split_part(file_name, '/', 1) ELSE 'Unknown' END AS depot,
    CAST(date_trunc('month', movement_date) AS DATE) AS month,
    CAST(count(*) AS BIGINT) AS entries, CAST(sum(quantity) AS BIGINT) AS units,
    CAST(count(DISTINCT CASE WHEN product_key <> -1 THEN product_key END) AS BIGINT) AS products
FROM fact_stock GROUP BY ALL
