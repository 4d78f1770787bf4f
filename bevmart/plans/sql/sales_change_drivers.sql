, sold AS (
    SELECT product_key,
        CAST(coalesce(sum(quantity) FILTER (WHERE year = 2008), 0) AS BIGINT) AS units_before,
        CAST(coalesce(sum(quantity) FILTER (WHERE year = 2009), 0) AS BIGINT) AS units_after,
        coalesce(sum(amount) FILTER (WHERE year = 2008), 0) AS amount_before,
        coalesce(sum(amount) FILTER (WHERE year = 2009), 0) AS amount_after
    FROM star WHERE year IN (2008, 2009) AND amount IS NOT NULL AND product_key <> -1 GROUP BY product_key
),
effects AS (
    SELECT *, amount_after - amount_before AS change,
        CASE WHEN (SELECT sum(units_before) FROM sold) = 0 THEN 0 ELSE CAST(amount_before AS DOUBLE)
            * ((SELECT sum(units_after) FROM sold) / (SELECT sum(units_before) FROM sold) - 1) END AS v,
        CASE WHEN units_before > 0 AND units_after > 0 THEN (CAST(amount_after AS DOUBLE) / units_after
            - CAST(amount_before AS DOUBLE) / units_before) * units_after ELSE 0 END AS p
    FROM sold
)
SELECT product_key, units_before, units_after, amount_before, amount_after, change,
    CASE WHEN abs(v) < 0.01 THEN 0 ELSE v END AS volume_effect,
    CASE WHEN abs(change - v - p) < 0.01 THEN 0 ELSE change - v - p END AS mix_effect,
    CASE WHEN abs(p) < 0.01 THEN 0 ELSE p END AS price_effect
FROM effects
