SELECT employee_id, first_name, last_name FROM employee
WHERE employee_id IN (
    SELECT employee_id FROM work_assignment JOIN job_order USING (order_id) WHERE city = 'Brno'
)
