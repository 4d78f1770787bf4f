SELECT * FROM fact_stock
