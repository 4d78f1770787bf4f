SELECT CAST(row_number() OVER (ORDER BY growth DESC NULLS LAST, amount_current DESC, employee_key) AS INTEGER) AS position,
    employee_key, name, amount_previous, amount_current, growth
FROM (SELECT g.*, e.name FROM (
    SELECT employee_key,
        CAST(coalesce(sum(amount) FILTER (WHERE year = 2008), 0) AS DECIMAL(38,2)) AS amount_previous,
        CAST(coalesce(sum(amount) FILTER (WHERE year = 2009), 0) AS DECIMAL(38,2)) AS amount_current,
        CASE WHEN coalesce(sum(amount) FILTER (WHERE year = 2008), 0) <> 0
             THEN CAST(coalesce(sum(amount) FILTER (WHERE year = 2009), 0) AS DOUBLE) / CAST(sum(amount) FILTER (WHERE year = 2008) AS DOUBLE) - 1 END AS growth
    FROM star WHERE employee_key <> -1 GROUP BY employee_key HAVING count(*) FILTER (WHERE year = 2009) > 0
) g LEFT JOIN dim_employee e USING (employee_key))
QUALIFY position <= 10
