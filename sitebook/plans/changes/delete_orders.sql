WITH gone AS (
    SELECT order_id FROM job_order
    WHERE order_id IN (
        SELECT order_id FROM record_change
        WHERE target_table = 'job_order' AND change_kind = 'delete'
    )
)
SELECT 'job_order' AS table_name, order_id, NULL::BIGINT AS employee_id, NULL::BIGINT AS material_id
FROM gone
UNION ALL
SELECT 'work_assignment', order_id, employee_id, NULL
FROM work_assignment JOIN gone USING (order_id)
UNION ALL
SELECT 'material', order_id, employee_id, material_id FROM material JOIN gone USING (order_id)
