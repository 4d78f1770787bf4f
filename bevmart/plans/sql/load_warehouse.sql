SELECT 'dim_date' AS table_name, CAST(
    date_diff('day', least(DATE '2000-01-01', (SELECT make_date(year(min(d)), 1, 1) FROM (
                SELECT sale_date AS d FROM star UNION ALL SELECT movement_date FROM fact_stock))),
          greatest(DATE '2009-12-31', (SELECT make_date(year(max(d)), 12, 31) FROM (
                SELECT sale_date AS d FROM star UNION ALL SELECT movement_date FROM fact_stock)))) + 1 AS BIGINT) AS row_count
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_employee', count(*) FROM dim_employee
UNION ALL SELECT 'dim_category', count(*) FROM dim_category
UNION ALL SELECT 'dim_presentation', count(*) FROM dim_presentation
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'fact_sales', count(*) FROM star
UNION ALL SELECT 'fact_stock', count(*) FROM fact_stock
