SELECT year, volume_cm3, container, units,
    CASE WHEN sum(units) OVER (PARTITION BY year) <> 0 THEN CAST(units AS DOUBLE) / sum(units) OVER (PARTITION BY year) END AS unit_share
FROM (SELECT s.year, p.volume_cm3, coalesce(p.container, 'Unknown') AS container, CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS units
      FROM star s LEFT JOIN product_flat p USING (product_key) WHERE s.sale_date IS NOT NULL GROUP BY ALL)
