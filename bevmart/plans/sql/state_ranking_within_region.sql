SELECT region, state, amount, liters, CAST(rank() OVER (PARTITION BY region ORDER BY amount DESC) AS INTEGER) AS rank
FROM (SELECT region, state, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount, CAST(coalesce(sum(liters), 0) AS DECIMAL(38,3)) AS liters
      FROM star WHERE region <> 'Unknown' AND state <> 'Unknown' GROUP BY ALL)
