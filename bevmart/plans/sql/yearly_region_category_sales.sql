SELECT year, region, category, CAST(count(*) AS BIGINT) AS lines,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(liters), 0) AS DECIMAL(38,3)) AS liters,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount
FROM star WHERE sale_date IS NOT NULL GROUP BY ALL
