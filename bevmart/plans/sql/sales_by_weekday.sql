SELECT CAST(isodow(sale_date) AS INTEGER) AS iso_weekday, CAST(count(*) AS BIGINT) AS lines,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount,
    CAST(count(DISTINCT sale_date) AS BIGINT) AS days,
    CAST(coalesce(sum(amount), 0) AS DOUBLE) / count(DISTINCT sale_date) AS amount_per_day
FROM star WHERE sale_date IS NOT NULL GROUP BY ALL
