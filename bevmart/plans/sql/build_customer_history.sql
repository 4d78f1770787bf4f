SELECT customer_key, valid_from, CAST(lead(valid_from) OVER w AS DATE) AS valid_to,
    row_number() OVER w = 1 AS is_first, customer_type, geo_id,
    nullif(trim(g.state), '') AS state, nullif(trim(g.region), '') AS region
FROM (
    SELECT * FROM (
        SELECT *, row_number() OVER d AS n, lag(customer_type) OVER d AS type_before, lag(geo_id) OVER d AS geo_before
        FROM (
            SELECT customer_id AS customer_key, CAST(received_at AS DATE) AS valid_from, customer_type, geo_id
            FROM valid_docs
            QUALIFY row_number() OVER (PARTITION BY customer_id, CAST(received_at AS DATE) ORDER BY received_at DESC, doc_id DESC) = 1
        ) WINDOW d AS (PARTITION BY customer_key ORDER BY valid_from)
    ) WHERE n = 1 OR customer_type IS DISTINCT FROM type_before OR geo_id IS DISTINCT FROM geo_before
) p LEFT JOIN geo_areas g USING (geo_id)
WINDOW w AS (PARTITION BY customer_key ORDER BY valid_from)
