SELECT s.year, coalesce(p.category, 'Unknown') AS category, CAST(count(*) AS BIGINT) AS entries,
    CAST(sum(s.quantity) AS BIGINT) AS units,
    CAST(count(DISTINCT CASE WHEN s.product_key <> -1 THEN s.product_key END) AS BIGINT) AS products
FROM fact_stock s LEFT JOIN product_flat p USING (product_key) GROUP BY ALL
