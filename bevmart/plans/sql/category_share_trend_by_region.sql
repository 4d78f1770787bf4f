SELECT region, category, year, amount, share,
    share - lag(share) OVER (PARTITION BY region, category ORDER BY year) AS share_change
FROM (
    SELECT region, category, year, amount,
        CASE WHEN sum(amount) OVER (PARTITION BY region, year) <> 0
             THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY region, year) AS DOUBLE) END AS share
    FROM (
        SELECT p.region, p.category, y.year, CAST(coalesce(a.amount, 0) AS DECIMAL(38,2)) AS amount
        FROM (SELECT DISTINCT region, category FROM star WHERE sale_date IS NOT NULL) p
        CROSS JOIN (VALUES (2006), (2007), (2008), (2009)) y(year)
        LEFT JOIN (SELECT region, category, year, sum(amount) AS amount FROM star WHERE sale_date IS NOT NULL GROUP BY ALL) a
        ON a.region = p.region AND a.category = p.category AND a.year = y.year
    )
)
