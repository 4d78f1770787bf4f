SELECT region, customer_type, amount, customers,
    CASE WHEN sum(amount) OVER (PARTITION BY region) <> 0 THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY region) AS DOUBLE) END AS region_share
FROM (SELECT region, customer_type, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount,
      CAST(count(DISTINCT CASE WHEN customer_key <> -1 THEN customer_key END) AS BIGINT) AS customers FROM star GROUP BY ALL)
