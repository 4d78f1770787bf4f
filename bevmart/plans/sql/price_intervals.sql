SELECT product_id, valid_from,
    lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
    CAST(price AS DECIMAL(18,2)) AS price,
    row_number() OVER (PARTITION BY product_id ORDER BY valid_from) = 1 AS is_first
FROM prices
