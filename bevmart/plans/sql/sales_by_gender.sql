SELECT gender, amount, units, sellers,
    CASE WHEN sum(amount) OVER () <> 0 THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER () AS DOUBLE) END AS amount_share
FROM (SELECT gender, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
      CAST(count(DISTINCT CASE WHEN employee_key <> -1 THEN employee_key END) AS BIGINT) AS sellers FROM star GROUP BY gender)
