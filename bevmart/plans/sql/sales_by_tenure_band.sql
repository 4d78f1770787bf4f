SELECT tenure_band, units, amount,
    CASE WHEN sum(amount) OVER () <> 0 THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER () AS DOUBLE) END AS amount_share,
    CASE WHEN tenure_band <> 'Unknown' THEN CAST(rank() OVER (PARTITION BY tenure_band <> 'Unknown' ORDER BY amount DESC) AS INTEGER) END AS rank
FROM (SELECT CASE WHEN employee_tenure IS NULL THEN 'Unknown' WHEN employee_tenure <= 3 THEN '0-3'
                  WHEN employee_tenure <= 6 THEN '4-6' ELSE '7+' END AS tenure_band,
      CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount
      FROM star GROUP BY ALL)
