WITH requests AS (
    SELECT *, row_number() OVER (ORDER BY changed_at, change_id) AS turn
    FROM (
        SELECT DISTINCT change_id, changed_at, target_table,
               CASE target_table
                   WHEN 'firm_client' THEN client_id WHEN 'job_order' THEN order_id
                   WHEN 'employee' THEN employee_id WHEN 'equipment' THEN equipment_id
                   ELSE material_id
               END AS target_id
        FROM record_change
        WHERE change_kind = 'delete'
          AND target_table IN ('firm_client', 'job_order', 'employee', 'equipment', 'material')
    )
),
stored AS (
    SELECT 'firm_client' AS target_table, client_id AS target_id FROM firm_client
    UNION SELECT 'job_order', order_id FROM job_order
    UNION SELECT 'employee', employee_id FROM employee
    UNION SELECT 'equipment', equipment_id FROM equipment
    UNION SELECT 'material', material_id FROM material
),
buying_staff AS (SELECT employee_id FROM staff INTERSECT SELECT employee_id FROM buyer),
blockers AS (
    SELECT 'firm_client' AS target_table, client_id AS target_id,
           'job_order' AS blocker_table, order_id AS blocker_id
    FROM job_order
    UNION ALL
    SELECT 'employee', employee_id, 'equipment', equipment_id
    FROM equipment JOIN buying_staff USING (employee_id)
),
found AS (FROM requests SEMI JOIN stored USING (target_table, target_id)),
blocked AS (
    SELECT DISTINCT r.change_id
    FROM found AS r JOIN blockers USING (target_table, target_id)
    ANTI JOIN requests AS earlier ON earlier.target_table = blocker_table
        AND earlier.target_id = blocker_id AND earlier.turn < r.turn
),
firsts AS (
    FROM found ANTI JOIN blocked USING (change_id)
    QUALIFY turn = min(turn) OVER (PARTITION BY target_table, target_id)
),
parents AS (
    SELECT material_id, 'job_order' AS target_table, order_id AS target_id FROM material
    UNION ALL
    SELECT material_id, 'employee', employee_id FROM material JOIN buying_staff USING (employee_id)
),
preempted AS (
    SELECT r.change_id
    FROM parents JOIN firsts AS parent USING (target_table, target_id)
    JOIN firsts AS r ON r.target_table = 'material' AND r.target_id = material_id
    WHERE parent.turn < r.turn
)
SELECT change_id, target_table, target_id,
       CASE WHEN change_id IN (FROM blocked) THEN 'blocked'
            WHEN change_id IN (SELECT change_id FROM firsts EXCEPT FROM preempted) THEN 'deleted'
            ELSE 'missing'
       END AS outcome
FROM requests
