WITH RECURSIVE orders AS (FROM job_order WHERE end_date < DATE '2024-01-01'),
assignments AS (FROM work_assignment SEMI JOIN orders USING (order_id)),
purchases AS (FROM material SEMI JOIN orders USING (order_id)),
buyers AS (FROM buyer SEMI JOIN purchases USING (employee_id)),
named (employee_id) AS (
    SELECT employee_id FROM buyers
    UNION
    SELECT supervisor_id FROM named JOIN staff USING (employee_id)
),
workers AS (FROM staff SEMI JOIN named USING (employee_id))
SELECT table_name, row_key, action, count(*) AS row_count
FROM (
    SELECT 'job_order', concat(order_id), 'moved' FROM orders
    UNION ALL
    SELECT 'work_assignment', concat(order_id, '/', employee_id), 'moved' FROM assignments
    UNION ALL
    SELECT 'material', concat(material_id), 'moved' FROM purchases
    UNION ALL
    SELECT 'firm_client', concat(client_id), 'copied'
    FROM firm_client SEMI JOIN orders USING (client_id)
    UNION ALL
    SELECT 'buyer', concat(employee_id), 'copied' FROM buyers
    UNION ALL
    SELECT 'staff', concat(employee_id), 'copied' FROM workers
    UNION ALL
    SELECT 'employee', concat(employee_id), 'copied' FROM employee
    WHERE employee_id IN (SELECT employee_id FROM assignments UNION SELECT employee_id FROM workers)
) AS archived (table_name, row_key, action)
GROUP BY ALL
