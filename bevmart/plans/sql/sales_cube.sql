SELECT year, region, category, customer_type, count(*) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
    coalesce(sum(liters), 0) AS liters, coalesce(sum(amount), 0) AS amount,
    count(DISTINCT customer_key) FILTER (WHERE customer_key <> -1) AS customers
FROM (SELECT * REPLACE (coalesce(CAST(year AS VARCHAR), 'Unknown') AS year) FROM star)
GROUP BY CUBE (year, region, category, customer_type)
