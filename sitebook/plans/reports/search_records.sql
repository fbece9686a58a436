SELECT 'firm_client' AS table_name, client_id AS row_id FROM firm_client
WHERE city = 'Brno' AND title = 'Bc.'
UNION SELECT 'job_order', order_id FROM job_order WHERE city = 'Brno' AND status = 'running'
UNION SELECT 'material', material_id FROM material WHERE kind = 'rebar' AND unit = 'tonne'
UNION SELECT 'employee', employee_id FROM employee WHERE specialty = 'mason'
UNION SELECT 'equipment', equipment_id FROM equipment
WHERE kind = 'cordless drill' AND state = 'in use'
