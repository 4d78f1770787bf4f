, field_lines AS (
    SELECT f.order_id, f.sale_date, f.customer_id AS c, f.employee_id AS e,
        CAST(f.quantity * CASE WHEN p.product_key IS NOT NULL THEN coalesce(
            (SELECT l.price FROM price_list l WHERE l.product_id = f.product_id AND l.valid_from <= f.sale_date AND l.price IS NOT NULL
             ORDER BY l.valid_from DESC, l.price DESC LIMIT 1),
            (SELECT l.price FROM price_list l WHERE l.product_id = f.product_id AND l.price IS NOT NULL
             ORDER BY l.valid_from, l.price DESC LIMIT 1)) END AS DECIMAL(18, 2)) AS amount
    FROM field_sales f LEFT JOIN dim_product p ON p.product_key = f.product_id
    WHERE f.sale_date IS NOT NULL
        AND f.customer_id IN (SELECT customer_key FROM dim_customer WHERE customer_key <> -1)
        AND f.employee_id IN (SELECT employee_key FROM dim_employee WHERE employee_key <> -1)
),
ended AS (SELECT e, max(sale_date) AS last_sale FROM field_lines GROUP BY e),
ordered AS (
    SELECT d.e, d.last_sale, f.c, f.e AS seller, count(DISTINCT f.order_id) AS n
    FROM ended d JOIN field_lines f ON f.sale_date BETWEEN d.last_sale - 364 AND d.last_sale
    GROUP BY ALL
),
regular AS (
    SELECT o.e, o.last_sale, o.c FROM ordered o
    WHERE o.seller = o.e AND NOT EXISTS (SELECT 1 FROM ordered x WHERE x.e = o.e AND x.c = o.c AND x.n > o.n)
)
SELECT r.e AS employee_key, f.e AS successor_key, r.last_sale,
    (SELECT count(*) FROM regular x WHERE x.e = r.e) AS regular_customers,
    count(DISTINCT f.c) AS moved_customers, count(*) AS lines, CAST(coalesce(sum(f.amount), 0) AS DECIMAL(38, 2)) AS amount
FROM regular r JOIN field_lines f ON f.c = r.c AND f.sale_date > r.last_sale
GROUP BY r.e, f.e, r.last_sale
