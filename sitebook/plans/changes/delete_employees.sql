WITH gone AS (
    SELECT employee_id FROM employee
    INTERSECT
    SELECT employee_id FROM record_change WHERE target_table = 'employee' AND change_kind = 'delete'
    EXCEPT (
        SELECT employee_id FROM staff
        INTERSECT SELECT employee_id FROM buyer
        INTERSECT SELECT employee_id FROM equipment
    )
),
gone_staff AS (SELECT employee_id FROM staff SEMI JOIN gone USING (employee_id)),
gone_buyers AS (SELECT employee_id FROM buyer SEMI JOIN gone_staff USING (employee_id)),
removed AS (
    SELECT 'employee' AS table_name, employee_id FROM gone
    UNION ALL SELECT 'contractor', employee_id FROM contractor JOIN gone USING (employee_id)
    UNION ALL SELECT 'staff', employee_id FROM gone_staff
    UNION ALL SELECT 'buyer', employee_id FROM gone_buyers
    UNION ALL SELECT 'payslip', employee_id FROM payslip JOIN gone USING (employee_id)
    UNION ALL
    SELECT 'work_assignment', employee_id FROM work_assignment JOIN gone USING (employee_id)
    UNION ALL
    SELECT 'material', employee_id FROM material SEMI JOIN gone_buyers USING (employee_id)
)
SELECT table_name, employee_id, 'removed' AS effect, count(*) AS row_count FROM removed GROUP BY ALL
UNION ALL
SELECT 'staff', employee_id, 'supervisor_cleared', count(*)
FROM staff ANTI JOIN gone USING (employee_id)
WHERE supervisor_id IN (FROM gone_staff)
GROUP BY ALL
