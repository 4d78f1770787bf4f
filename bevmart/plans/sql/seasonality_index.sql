SELECT CAST(month(month) AS INTEGER) AS calendar_month, avg(v) AS mean_amount,
    CASE WHEN (SELECT avg(v2) FROM (SELECT CAST(coalesce(sum(s.amount), 0) AS DOUBLE) AS v2 FROM months m2
        LEFT JOIN star s ON s.month = m2.month AND s.sale_date IS NOT NULL GROUP BY m2.month)) <> 0
    THEN avg(v) / (SELECT avg(v2) FROM (SELECT CAST(coalesce(sum(s.amount), 0) AS DOUBLE) AS v2 FROM months m2
        LEFT JOIN star s ON s.month = m2.month AND s.sale_date IS NOT NULL GROUP BY m2.month)) END AS seasonal_index
FROM (SELECT m.month, CAST(coalesce(sum(s.amount), 0) AS DOUBLE) AS v FROM months m
      LEFT JOIN star s ON s.month = m.month AND s.sale_date IS NOT NULL GROUP BY m.month)
GROUP BY ALL
