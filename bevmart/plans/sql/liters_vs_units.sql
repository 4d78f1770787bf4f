SELECT m.month, CAST(coalesce(a.units, 0) AS BIGINT) AS units, CAST(coalesce(a.liters, 0) AS DECIMAL(38,3)) AS liters,
    CASE WHEN a.lu <> 0 THEN CAST(a.liters AS DOUBLE) / a.lu END AS liters_per_unit
FROM months m LEFT JOIN (
    SELECT month, sum(quantity) AS units, sum(liters) AS liters, sum(quantity) FILTER (WHERE liters IS NOT NULL) AS lu
    FROM star WHERE sale_date IS NOT NULL GROUP BY month
) a USING (month)
