SELECT employee_id, first_name, last_name FROM employee
WHERE employee_id IN (
    SELECT employee_id FROM staff SEMI JOIN job_order USING (city) WHERE city <> ''
)
