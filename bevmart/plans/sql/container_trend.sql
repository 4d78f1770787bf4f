SELECT container, CAST(count(*) AS INTEGER) AS months, avg(u) AS mean_units, regr_slope(u, idx) AS slope,
    CASE WHEN avg(u) <> 0 THEN regr_slope(u, idx) / avg(u) END AS relative_slope
FROM (SELECT c.container, CAST(coalesce(a.units, 0) AS DOUBLE) AS u,
        CAST(datediff('month', DATE '2006-01-01', m.month) AS DOUBLE) AS idx
      FROM (SELECT DISTINCT container FROM star WHERE sale_date IS NOT NULL AND container IN ('can', 'bottle')
            AND month BETWEEN DATE '2006-01-01' AND DATE '2009-12-01') c CROSS JOIN months m
      LEFT JOIN (SELECT container, month, sum(quantity) AS units FROM star WHERE sale_date IS NOT NULL GROUP BY ALL) a
      ON a.container = c.container AND a.month = m.month)
GROUP BY container
