SELECT DISTINCT employee_id FROM employees
