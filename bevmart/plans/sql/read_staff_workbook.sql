SELECT employee_id, full_name, gender,
    DATE '1899-12-30' + CAST(trunc(birth_serial) AS INTEGER) AS birth_date,
    DATE '1899-12-30' + CAST(trunc(hire_serial) AS INTEGER) AS hire_date
FROM staff_sheet WHERE employee_id IS NOT NULL
