SELECT * FROM product_flat
