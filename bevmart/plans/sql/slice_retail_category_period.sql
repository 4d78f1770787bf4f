SELECT m.month, CAST(coalesce(a.lines, 0) AS BIGINT) AS lines, CAST(coalesce(a.units, 0) AS BIGINT) AS units,
    CAST(coalesce(a.liters, 0) AS DECIMAL(38,3)) AS liters, CAST(coalesce(a.amount, 0) AS DECIMAL(38,2)) AS amount
FROM (SELECT month FROM months WHERE month BETWEEN DATE '2008-01-01' AND DATE '2008-12-01') m LEFT JOIN (
    SELECT month, count(*) AS lines, sum(quantity) AS units, sum(liters) AS liters, sum(amount) AS amount FROM star
    WHERE customer_type = 'R' AND category = 'Energy Drink' AND sale_date BETWEEN DATE '2008-01-01' AND DATE '2008-12-31'
    GROUP BY month) a USING (month)
