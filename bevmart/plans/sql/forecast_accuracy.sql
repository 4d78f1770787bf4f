, points AS (
    SELECT c.category, date_diff('month', DATE '2006-01-01', m.month) + 1 AS t, CAST(coalesce(sum(s.amount), 0) AS DOUBLE) AS y
    FROM (SELECT DISTINCT category FROM star WHERE sale_date IS NOT NULL) c CROSS JOIN months m
    LEFT JOIN star s ON s.category = c.category AND s.month = m.month GROUP BY ALL
),
-- The level after month t, in closed form: each later value weighs 0.3 * 0.7^age, the first one 0.7^(t - 1).
levels AS (
    SELECT a.category, a.t, any_value(a.y) AS y,
        sum(CASE WHEN b.t = 1 THEN pow(0.7, a.t - 1) ELSE 0.3 * pow(0.7, a.t - b.t) END * b.y) AS level
    FROM points a JOIN points b ON a.category = b.category AND b.t <= a.t GROUP BY a.category, a.t
),
fits AS (
    SELECT category, t AS n, level, sqrt(sum(coalesce(e * e, 0)) OVER (PARTITION BY category ORDER BY t) / nullif(t - 1, 0)) AS sigma
    FROM (SELECT *, y - lag(level) OVER (PARTITION BY category ORDER BY t) AS e FROM levels)
),
compared AS (
    SELECT f.category, CAST(p.t - f.n AS INTEGER) AS horizon, f.level - p.y AS error, p.y,
        abs(f.level - p.y) <= 1.959964 * sigma * sqrt(1 + (p.t - f.n - 1) * 0.09) + 1e-9 AS covered
    FROM fits f JOIN points p ON p.category = f.category AND p.t - f.n BETWEEN 1 AND 15 WHERE f.n >= 24
)
SELECT category, horizon, count(*) AS forecasts, avg(error) AS mean_error, avg(abs(error)) AS mean_absolute_error,
    CASE WHEN sum(abs(y)) <> 0 THEN sum(abs(error)) / sum(abs(y)) END AS relative_error,
    avg(CAST(covered AS INTEGER)) AS coverage
FROM compared GROUP BY category, horizon
