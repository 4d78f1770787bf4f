SELECT CAST(count(*) AS BIGINT) AS retail_customers, CAST(ceil(count(*) / 5.0) AS BIGINT) AS top_customers,
    CAST(coalesce(sum(amount) FILTER (WHERE pos <= ceil(n / 5.0)), 0) AS DECIMAL(38,2)) AS top_amount,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS retail_amount,
    CASE WHEN sum(amount) <> 0 THEN CAST(coalesce(sum(amount) FILTER (WHERE pos <= ceil(n / 5.0)), 0) AS DOUBLE) / CAST(sum(amount) AS DOUBLE) END AS top_share
FROM (SELECT amount, row_number() OVER (ORDER BY amount DESC, customer_key) AS pos, count(*) OVER () AS n FROM (SELECT customer_key, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount FROM star
    WHERE customer_type = 'R' AND customer_key <> -1 GROUP BY customer_key))
