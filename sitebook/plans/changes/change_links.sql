WITH ${least_staff},
stored (target_table, row_id, parent_id) AS (
    SELECT 'staff', employee_id, supervisor_id FROM least_staff
    UNION SELECT 'equipment', equipment_id, employee_id FROM equipment
    UNION SELECT 'job_order', order_id, client_id FROM job_order
    UNION SELECT 'material', material_id, order_id FROM material
),
parents (target_table, new_parent_id) AS (
    SELECT 'staff', employee_id FROM staff
    UNION SELECT 'equipment', employee_id FROM buyer
    UNION SELECT 'job_order', client_id FROM firm_client
    UNION SELECT 'material', order_id FROM job_order
),
updates AS (
    SELECT DISTINCT change_id, changed_at, target_table,
           CASE target_table
               WHEN 'staff' THEN [employee_id, supervisor_id]
               WHEN 'equipment' THEN [equipment_id, employee_id]
               WHEN 'job_order' THEN [order_id, client_id]
               WHEN 'material' THEN [material_id, order_id]
           END AS ids,
           ids[1] AS row_id, ids[2] AS new_parent_id
    FROM link_change WHERE change_kind = 'update' AND ids IS NOT NULL
),
judged AS (
    SELECT u.*, parent_id,
           CASE WHEN s.row_id IS NULL THEN 'missing'
                WHEN u.new_parent_id IS NULL AND u.target_table <> 'staff' THEN 'required'
                WHEN u.new_parent_id IS NOT NULL AND p.new_parent_id IS NULL THEN 'no_parent'
                ELSE 'applied'
           END AS outcome
    FROM updates AS u
    LEFT JOIN stored AS s USING (target_table, row_id)
    LEFT JOIN parents AS p USING (target_table, new_parent_id)
)
SELECT change_id, target_table, row_id,
       coalesce(
           lag(IF(outcome = 'applied', [new_parent_id], NULL) IGNORE NULLS)
               OVER (PARTITION BY target_table, row_id ORDER BY changed_at, change_id),
           [parent_id]
       )[1] AS old_parent_id,
       new_parent_id, outcome
FROM judged
