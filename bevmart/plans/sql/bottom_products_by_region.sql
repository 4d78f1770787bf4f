SELECT region, position, product_key, name, category, units, amount FROM (
    SELECT r.region, p.product_key, p.name, p.category,
        CAST(coalesce(a.units, 0) AS BIGINT) AS units, CAST(coalesce(a.amount, 0) AS DECIMAL(38,2)) AS amount,
        CAST(row_number() OVER (PARTITION BY r.region ORDER BY coalesce(a.units, 0), p.product_key) AS INTEGER) AS position
    FROM (SELECT DISTINCT region FROM star WHERE region <> 'Unknown' AND product_key <> -1) r
    CROSS JOIN (SELECT * FROM product_flat WHERE product_key <> -1) p
    LEFT JOIN (SELECT region, product_key, sum(quantity) AS units, sum(amount) AS amount FROM star
               WHERE region <> 'Unknown' AND product_key <> -1 GROUP BY ALL) a
    ON a.region = r.region AND a.product_key = p.product_key
) WHERE position <= 3
