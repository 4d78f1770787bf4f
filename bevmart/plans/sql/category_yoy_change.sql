SELECT category, year, amount,
    CAST(lag(amount) OVER (PARTITION BY category ORDER BY year) AS DECIMAL(38,2)) AS previous_amount,
    CASE WHEN lag(amount) OVER (PARTITION BY category ORDER BY year) <> 0
         THEN CAST(amount AS DOUBLE) / CAST(lag(amount) OVER (PARTITION BY category ORDER BY year) AS DOUBLE) - 1 END AS change
FROM (SELECT c.category, y.year, CAST(coalesce(a.amount, 0) AS DECIMAL(38,2)) AS amount
      FROM (SELECT DISTINCT category FROM star WHERE sale_date IS NOT NULL) c
      CROSS JOIN (VALUES (2006), (2007), (2008), (2009)) y(year)
      LEFT JOIN (SELECT category, year, sum(amount) AS amount FROM star WHERE sale_date IS NOT NULL GROUP BY ALL) a
      ON a.category = c.category AND a.year = y.year)
