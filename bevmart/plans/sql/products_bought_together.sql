, contents AS (
    SELECT DISTINCT source_system, order_id, product_id FROM lines
    WHERE product_id IN (SELECT product_key FROM dim_product WHERE product_key <> -1)
),
orders_of AS (SELECT product_id, count(*) AS n FROM contents GROUP BY product_id),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT source_system, order_id FROM contents))
SELECT a.product_id AS product_a, b.product_id AS product_b, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
    count(*) AS orders_both, count(*) / any_value(total.n) AS support, count(*) / any_value(x.n) AS confidence_ab,
    count(*) / any_value(y.n) AS confidence_ba, count(*) * any_value(total.n) / (any_value(x.n) * any_value(y.n)) AS lift
FROM contents a JOIN contents b ON a.source_system = b.source_system AND a.order_id = b.order_id AND a.product_id < b.product_id
JOIN orders_of x ON x.product_id = a.product_id JOIN orders_of y ON y.product_id = b.product_id CROSS JOIN total
GROUP BY a.product_id, b.product_id
