SELECT category,
    arg_max(calendar_month, (seasonal_index, -calendar_month)) AS peak_month, max(seasonal_index) AS peak_index,
    arg_min(calendar_month, (seasonal_index, calendar_month)) AS low_month, min(seasonal_index) AS low_index
FROM (SELECT category, calendar_month, mean_amount,
    CASE WHEN avg(mean_amount) OVER (PARTITION BY category) <> 0 THEN mean_amount / avg(mean_amount) OVER (PARTITION BY category) END AS seasonal_index
FROM (SELECT category, CAST(month(month) AS INTEGER) AS calendar_month, avg(v) AS mean_amount FROM (SELECT c.category, m.month, CAST(coalesce(a.amount, 0) AS DOUBLE) AS v
      FROM (SELECT DISTINCT category FROM star WHERE sale_date IS NOT NULL) c CROSS JOIN months m
      LEFT JOIN (SELECT category, month, sum(amount) AS amount FROM star WHERE sale_date IS NOT NULL GROUP BY ALL) a
      ON a.category = c.category AND a.month = m.month) GROUP BY ALL)) WHERE category <> 'Unknown' AND seasonal_index IS NOT NULL GROUP BY category
