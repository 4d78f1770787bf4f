SELECT m.month, CAST(coalesce(a.lines, 0) AS BIGINT) AS lines, CAST(coalesce(a.units, 0) AS BIGINT) AS units,
    CAST(coalesce(a.amount, 0) AS DECIMAL(38,2)) AS amount, CAST(coalesce(a.liters, 0) AS DECIMAL(38,3)) AS liters
FROM months m LEFT JOIN (
    SELECT month, count(*) AS lines, sum(quantity) AS units, sum(amount) AS amount, sum(liters) AS liters
    FROM star WHERE sale_date IS NOT NULL GROUP BY month
) a USING (month)
