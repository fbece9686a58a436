WITH RECURSIVE ${least_staff},
${superiors},
leavers AS (SELECT employee_id, left_on FROM least_staff WHERE left_on < DATE '2024-12-31'),
nearest AS (
    SELECT employee_id, min_by(superior_id, steps) AS supervisor,
           min_by(superior_id, steps) FILTER (superior_id IN (FROM buyer)) AS taker
    FROM superiors
    WHERE steps > 0 AND superior_id NOT IN (SELECT employee_id FROM leavers)
    GROUP BY employee_id
)
SELECT 'staff' AS table_name, employee_id AS row_id, supervisor_id AS leaver_id,
       supervisor AS successor_id, NULL::DATE AS ended_on
FROM least_staff ANTI JOIN leavers USING (employee_id) LEFT JOIN nearest USING (employee_id)
WHERE supervisor_id IN (SELECT employee_id FROM leavers)
UNION
SELECT 'equipment', equipment_id, employee_id, taker, NULL
FROM equipment JOIN leavers USING (employee_id) LEFT JOIN nearest USING (employee_id)
UNION
SELECT 'work_assignment', order_id, employee_id, NULL, left_on
FROM work_assignment JOIN leavers USING (employee_id)
WHERE order_id IS NOT NULL AND date_to IS NULL AND date_from <= left_on
