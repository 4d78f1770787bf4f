SELECT category, CAST(h AS INTEGER) AS horizon, CAST(DATE '2009-12-01' + to_months(h) AS DATE) AS month, level AS forecast,
    level - 1.959964 * sigma * sqrt(1 + (h - 1) * 0.09) AS lower,
    level + 1.959964 * sigma * sqrt(1 + (h - 1) * 0.09) AS upper, sigma
FROM (
    SELECT category, max(level) FILTER (WHERE t = n) AS level,
        CASE WHEN max(n) > 1 THEN sqrt(sum(e * e) FILTER (WHERE t >= 2) / (max(n) - 1)) END AS sigma
    FROM (
        SELECT category, t, n, level, y - lag(level) OVER (w) AS e
        FROM (SELECT *, pow(0.7, t - 1) * first_y + acc AS level FROM (
            SELECT category, t, n, y,
                first_y, sum(CASE WHEN t2 >= 2 THEN 0.3 * pow(0.7, t - t2) * y2 ELSE 0 END) AS acc
            FROM (
                SELECT a.*, b.t AS t2, b.y AS y2
                FROM (SELECT category, t, y, n, first_y FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY month) AS t,
                        count(*) OVER (PARTITION BY category) AS n, first_value(y) OVER (PARTITION BY category ORDER BY month) AS first_y FROM (SELECT c.category, m.month, CAST(coalesce(a.amount, 0) AS DOUBLE) AS y
      FROM (SELECT DISTINCT category FROM star WHERE sale_date IS NOT NULL) c CROSS JOIN months m
      LEFT JOIN (SELECT category, month, sum(amount) AS amount FROM star WHERE sale_date IS NOT NULL GROUP BY ALL) a
      ON a.category = c.category AND a.month = m.month))) a
                JOIN (SELECT category, row_number() OVER (PARTITION BY category ORDER BY month) AS t, y FROM (SELECT c.category, m.month, CAST(coalesce(a.amount, 0) AS DOUBLE) AS y
      FROM (SELECT DISTINCT category FROM star WHERE sale_date IS NOT NULL) c CROSS JOIN months m
      LEFT JOIN (SELECT category, month, sum(amount) AS amount FROM star WHERE sale_date IS NOT NULL GROUP BY ALL) a
      ON a.category = c.category AND a.month = m.month)) b
                ON b.t <= a.t  AND a.category = b.category
            ) GROUP BY ALL
        )) WINDOW w AS (PARTITION BY category ORDER BY t)
    ) GROUP BY ALL
) CROSS JOIN range(1, 16) r(h)
