SELECT employee_id, first_name, last_name
FROM employee SEMI JOIN work_assignment USING (employee_id)
