SELECT gender,
    arg_max(age_band, (amount, -CASE age_band WHEN '<34' THEN 0 WHEN '34-40' THEN 1 WHEN '41-48' THEN 2 ELSE 3 END)) FILTER (WHERE age_band <> 'Unknown') AS best_band,
    max(amount) FILTER (WHERE age_band <> 'Unknown') AS amount,
    CASE WHEN sum(amount) <> 0 THEN CAST(max(amount) FILTER (WHERE age_band <> 'Unknown') AS DOUBLE) / CAST(sum(amount) AS DOUBLE) END AS gender_share
FROM (SELECT gender, age_band, amount,
    CASE WHEN gender <> 'Unknown' AND age_band <> 'Unknown'
         THEN CAST(rank() OVER (PARTITION BY gender, (gender <> 'Unknown' AND age_band <> 'Unknown') ORDER BY amount DESC) AS INTEGER) END AS rank
FROM (SELECT gender,
        CASE WHEN employee_age IS NULL THEN 'Unknown' WHEN employee_age < 34 THEN '<34' WHEN employee_age < 41 THEN '34-40'
             WHEN employee_age < 49 THEN '41-48' ELSE '49+' END AS age_band,
        CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount
      FROM star GROUP BY ALL)) WHERE gender <> 'Unknown' GROUP BY gender HAVING count(*) FILTER (WHERE age_band <> 'Unknown') > 0
