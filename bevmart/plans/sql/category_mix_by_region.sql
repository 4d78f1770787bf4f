SELECT region, category, amount,
    CASE WHEN sum(amount) OVER (PARTITION BY region) <> 0 THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY region) AS DOUBLE) END AS region_share,
    CASE WHEN sum(amount) OVER () <> 0 THEN CAST(sum(amount) OVER (PARTITION BY category) AS DOUBLE) / CAST(sum(amount) OVER () AS DOUBLE) END AS overall_share,
    CASE WHEN sum(amount) OVER (PARTITION BY region) <> 0 THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY region) AS DOUBLE) END
    - CASE WHEN sum(amount) OVER () <> 0 THEN CAST(sum(amount) OVER (PARTITION BY category) AS DOUBLE) / CAST(sum(amount) OVER () AS DOUBLE) END AS share_gap
FROM (SELECT region, category, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount FROM star GROUP BY ALL)
