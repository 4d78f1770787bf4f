SELECT file_name, line_no, product_id, movement_date, quantity FROM stock_classified WHERE outcome = 'valid'
