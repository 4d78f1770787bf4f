-- The warehouse derived from the raw tables in plain SQL (DuckDB dialect):
-- cleaned customers, employees, products, prices, the sales star and the
-- stock fact. Each report's SQL file is a SELECT over these views.
WITH
doc_fields AS (
    SELECT doc_id, received_at, payload,
        regexp_matches(payload, '^\s*(<\?xml[^>]*\?>\s*)?<customer[\s/>]')
            AND regexp_matches(payload, '(</customer>|/>)\s*$') AS well_formed,
        regexp_matches(payload, '^\s*(<\?xml[^>]*\?>\s*)?<customer\s+([^>]*\s)?id\s*=') AS has_id,
        regexp_extract(payload, '<customer\s+([^>]*\s)?id\s*=\s*"([^"]*)"', 2) AS id_text,
        regexp_extract(payload, '<name>(.*?)</name>', 1) AS name_raw,
        regexp_extract(payload, '<type>(.*?)</type>', 1) AS type_raw,
        regexp_extract(payload, '<birthDate>(.*?)</birthDate>', 1) AS birth_raw,
        regexp_extract(payload, '<street>(.*?)</street>', 1) AS street_raw,
        regexp_extract(payload, '<city>(.*?)</city>', 1) AS city_raw,
        regexp_extract(payload, '<geoId>(.*?)</geoId>', 1) AS geo_raw
    FROM customer_feed
),
doc_text AS (
    SELECT *,
        nullif(regexp_replace(replace(replace(replace(replace(replace(name_raw, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g'), '') AS name_t,
        nullif(regexp_replace(type_raw, '^\s+|\s+$', '', 'g'), '') AS type_t,
        nullif(regexp_replace(birth_raw, '^\s+|\s+$', '', 'g'), '') AS birth_t,
        nullif(regexp_replace(replace(replace(replace(replace(replace(street_raw, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g'), '') AS street_t,
        nullif(regexp_replace(replace(replace(replace(replace(replace(city_raw, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g'), '') AS city_t,
        nullif(regexp_replace(geo_raw, '^\s+|\s+$', '', 'g'), '') AS geo_t,
        nullif(regexp_replace(id_text, '^\s+|\s+$', '', 'g'), '') AS id_t
    FROM doc_fields
),
docs AS (
    SELECT doc_id, received_at, payload,
        CASE WHEN NOT well_formed THEN 'malformed'
             WHEN NOT has_id THEN 'no_id'
             WHEN id_t IS NULL OR NOT regexp_full_match(id_t, '[0-9]+') OR TRY_CAST(id_t AS BIGINT) IS NULL
                  OR TRY_CAST(id_t AS BIGINT) <= 0 THEN 'bad_id' END AS reason,
        TRY_CAST(id_t AS BIGINT) AS customer_id,
        name_t AS name,
        CASE WHEN upper(type_t) IN ('R', 'W') THEN upper(type_t) END AS customer_type,
        CASE WHEN regexp_full_match(birth_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(birth_t, '%Y-%m-%d') AS DATE) END AS birth_date,
        street_t AS street, city_t AS city,
        TRY_CAST(geo_t AS INTEGER) AS geo_id
    FROM doc_text
),
valid_docs AS (
    SELECT doc_id, received_at, customer_id, name, customer_type, birth_date, street, city, geo_id
    FROM docs WHERE reason IS NULL
),
dim_customer AS (
    SELECT customer_key, name, customer_type, birth_date, geo_id,
        nullif(trim(g.state), '') AS state, nullif(trim(g.region), '') AS region
    FROM (
        SELECT customer_id AS customer_key,
            arg_max(name, (received_at, doc_id)) AS name,
            arg_max(customer_type, (received_at, doc_id)) AS customer_type,
            arg_max(birth_date, (received_at, doc_id)) AS birth_date,
            arg_max(geo_id, (received_at, doc_id)) AS geo_id
        FROM (SELECT customer_id, received_at, doc_id, name, customer_type, birth_date, geo_id FROM valid_docs)
        GROUP BY customer_id
    ) c LEFT JOIN geo_areas g USING (geo_id)
    UNION ALL
    SELECT -1, 'Unknown', 'Unknown', NULL, NULL, 'Unknown', 'Unknown'
),
dim_employee AS (
    SELECT employee_id AS employee_key, trim(full_name) AS name,
        CASE WHEN upper(trim(gender)) IN ('F', 'FEMALE') THEN 'F'
             WHEN upper(trim(gender)) IN ('M', 'MALE') THEN 'M' END AS gender,
        DATE '1899-12-30' + CAST(trunc(birth_serial) AS INTEGER) AS birth_date,
        DATE '1899-12-30' + CAST(trunc(hire_serial) AS INTEGER) AS hire_date
    FROM (SELECT DISTINCT * FROM staff_sheet WHERE employee_id IS NOT NULL)
    UNION ALL
    SELECT -1, 'Unknown', 'Unknown', NULL, NULL
),
catalog_clean AS (
    SELECT DISTINCT product_id, trim(name) AS name,
        CASE lower(trim(category)) WHEN 'beer' THEN 'Beer' WHEN 'cola' THEN 'Cola'
            WHEN 'energy drink' THEN 'Energy Drink' WHEN 'juice' THEN 'Juice' WHEN 'soda' THEN 'Soda' END AS category,
        volume_cm3,
        CASE WHEN lower(trim(container)) IN ('can', 'bottle') THEN lower(trim(container)) END AS container
    FROM product_catalog
),
dim_category AS (
    SELECT CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS category_key, category
    FROM (SELECT DISTINCT category FROM catalog_clean WHERE category IS NOT NULL)
),
dim_presentation AS (
    SELECT CAST(row_number() OVER (ORDER BY volume_cm3, container) AS INTEGER) AS presentation_key, volume_cm3, container
    FROM (SELECT DISTINCT volume_cm3, container FROM catalog_clean WHERE volume_cm3 IS NOT NULL AND container IS NOT NULL)
),
dim_product AS (
    SELECT p.product_id AS product_key, p.name, c.category_key, pr.presentation_key,
        regexp_matches(p.name, '(?i)\bdiet\b') AS is_diet
    FROM catalog_clean p
    LEFT JOIN dim_category c ON c.category = p.category
    LEFT JOIN dim_presentation pr ON pr.volume_cm3 = p.volume_cm3 AND pr.container = p.container
    UNION ALL
    SELECT -1, 'Unknown', NULL, NULL, NULL
),
product_flat AS (
    SELECT p.product_key, p.name, coalesce(c.category, 'Unknown') AS category, pr.volume_cm3,
        coalesce(pr.container, 'Unknown') AS container, p.is_diet
    FROM dim_product p
    LEFT JOIN dim_category c USING (category_key)
    LEFT JOIN dim_presentation pr USING (presentation_key)
),
prices AS (
    SELECT product_id, valid_from, max(price) AS price FROM price_list WHERE price IS NOT NULL GROUP BY ALL
),
lines AS (
    SELECT 'history' AS source_system, order_id, sale_date, customer_id, employee_id, product_id, quantity
    FROM history_sales
    UNION ALL
    SELECT 'current', bill_id, CAST(billed_at AS DATE), client_id, seller_id, item_id, units FROM current_bills
),
resolved AS (
    SELECT l.*,
        coalesce(c.customer_key, -1) AS customer_key,
        coalesce(e.employee_key, -1) AS employee_key,
        coalesce(p.product_key, -1) AS product_key,
        c.birth_date AS c_birth, c.customer_type AS c_type, c.region AS c_region, c.state AS c_state,
        e.birth_date AS e_birth, e.hire_date AS e_hire, e.gender AS e_gender,
        p.volume_cm3, p.category AS p_category, p.container AS p_container, p.is_diet
    FROM lines l
    LEFT JOIN dim_customer c ON c.customer_key = l.customer_id
    LEFT JOIN dim_employee e ON e.employee_key = l.employee_id
    LEFT JOIN product_flat p ON p.product_key = l.product_id
),
priced AS (
    SELECT r.*,
        CASE WHEN r.sale_date IS NOT NULL AND r.product_key <> -1 THEN coalesce(
            (SELECT x.price FROM prices x WHERE x.product_id = r.product_key AND x.valid_from <= r.sale_date
             ORDER BY x.valid_from DESC LIMIT 1),
            (SELECT x.price FROM prices x WHERE x.product_id = r.product_key ORDER BY x.valid_from ASC LIMIT 1)
        ) END AS unit_price,
        CASE WHEN r.sale_date IS NOT NULL AND r.product_key <> -1
             AND NOT EXISTS (SELECT 1 FROM prices x WHERE x.product_id = r.product_key AND x.valid_from <= r.sale_date)
             AND EXISTS (SELECT 1 FROM prices x WHERE x.product_id = r.product_key) THEN 1 ELSE 0 END AS fallback_priced
    FROM resolved r
),
fact AS (
    SELECT source_system, order_id, sale_date,
        CAST(year(sale_date) AS INTEGER) AS year,
        CAST(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS INTEGER) AS date_key,
        CAST(date_trunc('month', sale_date) AS DATE) AS month,
        customer_key, employee_key, product_key, quantity,
        CAST(unit_price AS DECIMAL(18,2)) AS unit_price,
        CAST(quantity * unit_price AS DECIMAL(18,2)) AS amount,
        CAST(quantity * volume_cm3 / 1000 AS DECIMAL(18,3)) AS liters,
        CASE WHEN year(sale_date) - year(c_birth) - CASE WHEN (month(sale_date), day(sale_date)) < (month(c_birth), day(c_birth)) THEN 1 ELSE 0 END >= 0
             THEN CAST(year(sale_date) - year(c_birth) - CASE WHEN (month(sale_date), day(sale_date)) < (month(c_birth), day(c_birth)) THEN 1 ELSE 0 END AS INTEGER) END AS customer_age,
        CASE WHEN year(sale_date) - year(e_birth) - CASE WHEN (month(sale_date), day(sale_date)) < (month(e_birth), day(e_birth)) THEN 1 ELSE 0 END >= 0
             THEN CAST(year(sale_date) - year(e_birth) - CASE WHEN (month(sale_date), day(sale_date)) < (month(e_birth), day(e_birth)) THEN 1 ELSE 0 END AS INTEGER) END AS employee_age,
        CASE WHEN year(sale_date) - year(e_hire) - CASE WHEN (month(sale_date), day(sale_date)) < (month(e_hire), day(e_hire)) THEN 1 ELSE 0 END >= 0
             THEN CAST(year(sale_date) - year(e_hire) - CASE WHEN (month(sale_date), day(sale_date)) < (month(e_hire), day(e_hire)) THEN 1 ELSE 0 END AS INTEGER) END AS employee_tenure,
        coalesce(c_type, 'Unknown') AS customer_type, coalesce(c_region, 'Unknown') AS region,
        coalesce(c_state, 'Unknown') AS state, coalesce(e_gender, 'Unknown') AS gender,
        coalesce(p_category, 'Unknown') AS category, coalesce(p_container, 'Unknown') AS container,
        is_diet, fallback_priced
    FROM priced
),
star AS (
    SELECT *,
        CASE WHEN customer_age BETWEEN 0 AND 19 THEN '0-19' WHEN customer_age BETWEEN 20 AND 39 THEN '20-39'
             WHEN customer_age BETWEEN 40 AND 50 THEN '40-50' WHEN customer_age BETWEEN 51 AND 65 THEN '51-65'
             WHEN customer_age >= 66 THEN '66+' ELSE 'Unknown' END AS age_group
    FROM fact
),
months AS (
    SELECT CAST(m AS DATE) AS month FROM range(DATE '2006-01-01', DATE '2010-01-01', INTERVAL 1 MONTH) t(m)
),
stock_prepared AS (
    SELECT file_name, line_no, line, trim(regexp_replace(line, '\r$', ''), ' ') AS text FROM stock_text
),
stock_lines AS (
    SELECT file_name, line_no, line, text,
        string_split(text, ';') AS f,
        trim(string_split(text, ';')[1], ' ') AS f1,
        trim(string_split(text, ';')[2], ' ') AS f2,
        trim(string_split(text, ';')[3], ' ') AS f3
    FROM stock_prepared
),
stock_classified AS (
    SELECT file_name, line_no, line,
        CASE WHEN text = '' OR starts_with(text, '#') OR lower(replace(text, ' ', '')) = 'product_id;movement_date;quantity' THEN 'skipped'
             WHEN len(f) <> 3 THEN 'field_count'
             WHEN NOT regexp_full_match(f1, '[0-9]+') OR TRY_CAST(f1 AS BIGINT) IS NULL THEN 'bad_product'
             WHEN NOT regexp_full_match(f2, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(f2, '%Y-%m-%d') IS NULL THEN 'bad_date'
             WHEN NOT regexp_full_match(f3, '[0-9]+') OR TRY_CAST(f3 AS BIGINT) IS NULL THEN 'bad_quantity'
             ELSE 'valid' END AS outcome,
        TRY_CAST(f1 AS BIGINT) AS product_id,
        CAST(try_strptime(f2, '%Y-%m-%d') AS DATE) AS movement_date,
        TRY_CAST(f3 AS BIGINT) AS quantity
    FROM stock_lines
),
fact_stock AS (
    SELECT s.file_name, s.line_no,
        CAST(year(movement_date) * 10000 + month(movement_date) * 100 + day(movement_date) AS INTEGER) AS date_key,
        movement_date, CAST(year(movement_date) AS INTEGER) AS year,
        coalesce(p.product_key, -1) AS product_key, s.quantity
    FROM stock_classified s LEFT JOIN dim_product p ON p.product_key = s.product_id
    WHERE s.outcome = 'valid'
)
