SELECT employee_id, first_name, last_name, order_id, date_from, date_to, work_kind, city, status
FROM employee
LEFT JOIN (SELECT DISTINCT * FROM work_assignment) USING (employee_id)
LEFT JOIN job_order USING (order_id)
