, decoded AS (
    SELECT replace(replace(replace(replace(replace(name_raw, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS name_text,
        type_raw, birth_raw, geo_raw, d.name, d.customer_type, d.birth_date, d.geo_id
    FROM doc_text t JOIN docs d USING (doc_id) WHERE d.reason IS NULL
),
staff AS (SELECT * FROM staff_sheet WHERE employee_id IS NOT NULL),
cleaned AS (
    SELECT 'customer_feed' AS source_table, 'name' AS column_name, name_text AS raw, name AS clean FROM decoded
    UNION ALL SELECT 'customer_feed', 'type', type_raw, customer_type FROM decoded
    UNION ALL SELECT 'customer_feed', 'birthDate', birth_raw, CAST(birth_date AS VARCHAR) FROM decoded
    UNION ALL SELECT 'customer_feed', 'geoId', geo_raw, CAST(geo_id AS VARCHAR) FROM decoded
    UNION ALL SELECT 'staff_sheet', 'full_name', full_name, trim(full_name) FROM staff
    UNION ALL SELECT 'staff_sheet', 'gender', gender, CASE WHEN upper(trim(gender)) IN ('F', 'FEMALE') THEN 'F'
        WHEN upper(trim(gender)) IN ('M', 'MALE') THEN 'M' END FROM staff
    UNION ALL SELECT 'product_catalog', 'name', name, trim(name) FROM product_catalog
    UNION ALL SELECT 'product_catalog', 'category', category, list_filter(['Beer', 'Cola', 'Energy Drink', 'Juice', 'Soda'],
        lambda k: lower(k) = lower(trim(category)))[1] FROM product_catalog
    UNION ALL SELECT 'product_catalog', 'container', container,
        CASE WHEN lower(trim(container)) IN ('can', 'bottle') THEN lower(trim(container)) END FROM product_catalog
    UNION ALL SELECT 'geo_areas', 'state', state, nullif(trim(state), '') FROM geo_areas
    UNION ALL SELECT 'geo_areas', 'region', region, nullif(trim(region), '') FROM geo_areas
)
SELECT source_table, column_name, CASE WHEN raw IS NULL OR trim(raw) = '' THEN 'missing' WHEN clean IS NULL THEN 'discarded'
    WHEN clean = raw THEN 'kept' ELSE 'changed' END AS outcome, count(*) AS value_count
FROM cleaned GROUP BY ALL
