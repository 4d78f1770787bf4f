SELECT 'history_sales' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM history_sales
UNION ALL SELECT 'current_bills', count(*) FROM current_bills
UNION ALL SELECT 'customer_feed', count(*) FROM customer_feed
UNION ALL SELECT 'staff_sheet', count(*) FROM staff_sheet
UNION ALL SELECT 'stock_text', count(*) FROM stock_text
UNION ALL SELECT 'product_catalog', count(*) FROM product_catalog
UNION ALL SELECT 'price_list', count(*) FROM price_list
UNION ALL SELECT 'geo_areas', count(*) FROM geo_areas
