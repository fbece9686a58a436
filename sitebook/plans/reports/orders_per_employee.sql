SELECT employee_id, first_name, last_name, count(DISTINCT order_id) AS order_count
FROM employee LEFT JOIN work_assignment USING (employee_id)
GROUP BY ALL
