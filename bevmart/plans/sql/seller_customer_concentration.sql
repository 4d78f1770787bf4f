SELECT employee_key, CAST(count(*) AS BIGINT) AS customers, CAST(ceil(count(*) / 5.0) AS BIGINT) AS top_customers,
    CAST(sum(amount) FILTER (WHERE pos <= ceil(n / 5.0)) AS DECIMAL(38,2)) AS top_amount, CAST(sum(amount) AS DECIMAL(38,2)) AS seller_amount,
    CASE WHEN sum(amount) <> 0 THEN CAST(sum(amount) FILTER (WHERE pos <= ceil(n / 5.0)) AS DOUBLE) / CAST(sum(amount) AS DOUBLE) END AS top_share
FROM (SELECT employee_key, amount, row_number() OVER (PARTITION BY employee_key ORDER BY amount DESC, customer_key) AS pos, count(*) OVER (PARTITION BY employee_key) AS n
    FROM (SELECT employee_key, customer_key, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount FROM star
        WHERE employee_key <> -1 AND customer_key <> -1 GROUP BY ALL))
GROUP BY employee_key
