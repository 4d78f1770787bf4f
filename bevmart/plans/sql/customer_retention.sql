, bought AS (
    SELECT customer_key, CAST(date_trunc('quarter', sale_date) AS DATE) AS quarter, amount FROM star
    WHERE customer_key <> -1 AND sale_date BETWEEN DATE '2006-01-01' AND DATE '2009-12-31'
),
cohorts AS (SELECT customer_key, min(quarter) AS cohort_quarter FROM bought GROUP BY customer_key),
sizes AS (SELECT cohort_quarter, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_quarter),
grid AS (
    SELECT s.*, CAST(q AS DATE) AS quarter, CAST(date_diff('quarter', cohort_quarter, q) AS INTEGER) AS quarters_since
    FROM sizes s CROSS JOIN range(DATE '2006-01-01', DATE '2010-01-01', INTERVAL 3 MONTH) t(q) WHERE q >= cohort_quarter
)
SELECT g.cohort_quarter, quarters_since, cohort_customers, count(DISTINCT b.customer_key) AS active_customers,
    count(DISTINCT b.customer_key) / cohort_customers AS retention, coalesce(sum(b.amount), 0) AS amount
FROM grid g LEFT JOIN (SELECT * FROM bought JOIN cohorts USING (customer_key)) b
    ON b.cohort_quarter = g.cohort_quarter AND b.quarter = g.quarter
GROUP BY g.cohort_quarter, quarters_since, cohort_customers
