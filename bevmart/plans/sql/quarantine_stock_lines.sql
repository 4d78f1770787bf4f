SELECT file_name, line_no, line, outcome AS reason FROM stock_classified WHERE outcome NOT IN ('valid', 'skipped')
