SELECT year, is_diet, units, amount,
    CASE WHEN sum(amount) OVER (PARTITION BY year) <> 0 THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY year) AS DOUBLE) END AS year_share,
    CASE WHEN lag(amount) OVER (PARTITION BY is_diet ORDER BY year) <> 0
         THEN CAST(amount AS DOUBLE) / CAST(lag(amount) OVER (PARTITION BY is_diet ORDER BY year) AS DOUBLE) - 1 END AS change
FROM (SELECT y.year, d.is_diet, CAST(coalesce(a.units, 0) AS BIGINT) AS units, CAST(coalesce(a.amount, 0) AS DECIMAL(38,2)) AS amount
      FROM (VALUES (2006), (2007), (2008), (2009)) y(year) CROSS JOIN (VALUES (false), (true)) d(is_diet)
      LEFT JOIN (SELECT year, is_diet, sum(quantity) AS units, sum(amount) AS amount FROM star
                 WHERE sale_date IS NOT NULL AND is_diet IS NOT NULL GROUP BY ALL) a ON a.year = y.year AND a.is_diet = d.is_diet)
