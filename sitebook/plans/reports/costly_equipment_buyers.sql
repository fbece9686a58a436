SELECT employee_id, first_name, last_name FROM employee
WHERE employee_id IN (SELECT employee_id FROM equipment WHERE price > 10000)
