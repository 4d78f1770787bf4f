SELECT year, age_group, units, amount,
    CASE WHEN sum(amount) OVER (PARTITION BY year) <> 0 THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY year) AS DOUBLE) END AS amount_share
FROM (SELECT year, age_group, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount
      FROM star WHERE sale_date IS NOT NULL GROUP BY ALL)
