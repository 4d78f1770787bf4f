, history AS (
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
),
labelled AS (
    SELECT s.year, s.amount, s.region AS region_now, s.customer_type AS type_now,
        coalesce((SELECT struct_pack(r := coalesce(h.region, 'Unknown'), t := coalesce(h.customer_type, 'Unknown')) FROM history h
                  WHERE h.customer_key = s.customer_key AND (h.is_first OR h.valid_from <= s.sale_date)
                  ORDER BY h.valid_from DESC LIMIT 1), struct_pack(r := 'Unknown', t := 'Unknown')) AS sold
    FROM star s WHERE s.sale_date IS NOT NULL
)
SELECT year, region, customer_type, CAST(sum(a) AS BIGINT) AS lines_as_sold,
    coalesce(sum(amount) FILTER (WHERE a = 1), 0) AS amount_as_sold, CAST(sum(1 - a) AS BIGINT) AS lines_now,
    coalesce(sum(amount) FILTER (WHERE a = 0), 0) AS amount_now
FROM (SELECT year, sold.r AS region, sold.t AS customer_type, 1 AS a, amount FROM labelled
      UNION ALL SELECT year, region_now, type_now, 0, amount FROM labelled)
GROUP BY ALL
