SELECT source_system, order_id, sale_date, month, year, customer_key, customer_type, region, state,
    employee_key, gender, product_key, category, container, is_diet, quantity, amount, liters,
    customer_age, employee_age, employee_tenure, age_group FROM star
