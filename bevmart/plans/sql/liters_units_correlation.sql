SELECT CAST(count(*) AS INTEGER) AS months,
    CASE WHEN stddev_pop(l) > 0 AND stddev_pop(u) > 0 THEN corr(l, u) END AS correlation
FROM (SELECT m.month, CAST(coalesce(a.liters, 0) AS DOUBLE) AS l, CAST(coalesce(a.units, 0) AS DOUBLE) AS u
      FROM months m LEFT JOIN (SELECT month, sum(quantity) AS units, sum(liters) AS liters FROM star
                               WHERE sale_date IS NOT NULL GROUP BY month) a USING (month))
