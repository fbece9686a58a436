WITH requests AS (FROM record_change WHERE change_kind = 'delete')
SELECT 'firm_client' AS target_table, client_id AS target_id,
       'job_order' AS blocker_table, order_id AS blocker_id
FROM job_order SEMI JOIN firm_client USING (client_id)
WHERE client_id IN (SELECT client_id FROM requests AS r WHERE r.target_table = 'firm_client')
UNION ALL
SELECT 'employee', employee_id, 'equipment', equipment_id
FROM equipment
SEMI JOIN employee USING (employee_id)
SEMI JOIN staff USING (employee_id)
SEMI JOIN buyer USING (employee_id)
WHERE employee_id IN (SELECT employee_id FROM requests WHERE target_table = 'employee')
