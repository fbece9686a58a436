WITH ${least_staff}
SELECT employee_id, first_name, last_name, phone, email, hired_on, left_on
FROM employee JOIN least_staff USING (employee_id) SEMI JOIN buyer USING (employee_id)
