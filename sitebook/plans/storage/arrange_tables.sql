SELECT table_name, month, count(*) AS row_count, min(id) AS lowest_id, max(id) AS highest_id
FROM (
    SELECT 'payslip', date_trunc('month', pay_month)::DATE, employee_id FROM payslip
    UNION ALL SELECT 'firm_client', NULL, client_id FROM firm_client
    UNION ALL SELECT 'job_order', NULL, order_id FROM job_order
    UNION ALL SELECT 'employee', NULL, employee_id FROM employee
    UNION ALL SELECT 'contractor', NULL, employee_id FROM contractor
    UNION ALL SELECT 'staff', NULL, employee_id FROM staff
    UNION ALL SELECT 'buyer', NULL, employee_id FROM buyer
    UNION ALL SELECT 'work_assignment', NULL, order_id FROM work_assignment
    UNION ALL SELECT 'equipment', NULL, equipment_id FROM equipment
    UNION ALL SELECT 'material', NULL, order_id FROM material
) AS stored (table_name, month, id)
GROUP BY ALL
