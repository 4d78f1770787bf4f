SELECT region, liters, amount, units, CAST(rank() OVER (ORDER BY liters DESC) AS INTEGER) AS rank
FROM (SELECT region, CAST(coalesce(sum(liters), 0) AS DECIMAL(38,3)) AS liters, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount,
      CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units FROM star WHERE region <> 'Unknown' GROUP BY region)
