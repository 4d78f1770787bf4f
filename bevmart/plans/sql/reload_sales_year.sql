SELECT year, CAST(count(*) AS BIGINT) AS row_count,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount FROM star GROUP BY year
