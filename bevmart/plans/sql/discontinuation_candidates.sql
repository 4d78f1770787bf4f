SELECT CAST(row_number() OVER (ORDER BY units, product_key) AS INTEGER) AS position, product_key, name, category, units, amount,
    CASE WHEN (SELECT median(units) FROM (SELECT p.product_key, p.name, p.category, CAST(coalesce(a.units, 0) AS BIGINT) AS units,
    CAST(coalesce(a.liters, 0) AS DECIMAL(38,3)) AS liters, CAST(coalesce(a.amount, 0) AS DECIMAL(38,2)) AS amount
FROM product_flat p LEFT JOIN (SELECT product_key, sum(quantity) AS units, sum(liters) AS liters, sum(amount) AS amount
                               FROM star GROUP BY product_key) a USING (product_key)
WHERE p.product_key <> -1)) <> 0 THEN units / (SELECT median(units) FROM (SELECT p.product_key, p.name, p.category, CAST(coalesce(a.units, 0) AS BIGINT) AS units,
    CAST(coalesce(a.liters, 0) AS DECIMAL(38,3)) AS liters, CAST(coalesce(a.amount, 0) AS DECIMAL(38,2)) AS amount
FROM product_flat p LEFT JOIN (SELECT product_key, sum(quantity) AS units, sum(liters) AS liters, sum(amount) AS amount
                               FROM star GROUP BY product_key) a USING (product_key)
WHERE p.product_key <> -1)) END AS median_ratio
FROM (SELECT p.product_key, p.name, p.category, CAST(coalesce(a.units, 0) AS BIGINT) AS units,
    CAST(coalesce(a.liters, 0) AS DECIMAL(38,3)) AS liters, CAST(coalesce(a.amount, 0) AS DECIMAL(38,2)) AS amount
FROM product_flat p LEFT JOIN (SELECT product_key, sum(quantity) AS units, sum(liters) AS liters, sum(amount) AS amount
                               FROM star GROUP BY product_key) a USING (product_key)
WHERE p.product_key <> -1) QUALIFY position <= 2
