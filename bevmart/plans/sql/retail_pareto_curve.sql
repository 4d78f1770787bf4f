SELECT customer_key, amount, CAST(pos AS BIGINT) AS position,
    CAST(sum(amount) OVER (ORDER BY pos ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS cumulative_amount,
    CASE WHEN total <> 0 THEN CAST(sum(amount) OVER (ORDER BY pos ROWS UNBOUNDED PRECEDING) AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
    CAST(pos AS DOUBLE) / n AS customer_fraction
FROM (SELECT customer_key, amount, row_number() OVER (ORDER BY amount DESC, customer_key) AS pos,
      count(*) OVER () AS n, sum(amount) OVER () AS total FROM (SELECT customer_key, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount FROM star
    WHERE customer_type = 'R' AND customer_key <> -1 GROUP BY customer_key))
