SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY amount DESC NULLS LAST, product_key) AS INTEGER) AS position,
    product_key, name, amount
FROM (SELECT s.region, s.product_key, p.name, CAST(sum(s.amount) AS DECIMAL(38,2)) AS amount
      FROM star s LEFT JOIN dim_product p USING (product_key) WHERE s.region <> 'Unknown' AND s.product_key <> -1 GROUP BY ALL)
QUALIFY position <= 3
