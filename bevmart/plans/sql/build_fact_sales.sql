SELECT source_system, order_id, sale_date, year, date_key, customer_key, employee_key, product_key,
    quantity, unit_price, amount, liters, customer_age, employee_age, employee_tenure, age_group FROM star
