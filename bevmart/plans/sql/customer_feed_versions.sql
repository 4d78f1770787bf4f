SELECT customer_id, CAST(count(*) AS BIGINT) AS documents,
    CAST(count(DISTINCT (name, customer_type, birth_date, street, city, geo_id)) AS BIGINT) AS distinct_versions,
    count(DISTINCT coalesce(customer_type, '<null>')) > 1 AS type_changed,
    count(DISTINCT coalesce(CAST(geo_id AS VARCHAR), '<null>')) > 1 AS geo_changed,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM valid_docs GROUP BY customer_id
