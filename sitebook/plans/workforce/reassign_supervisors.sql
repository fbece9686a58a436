WITH RECURSIVE ${least_staff},
${superiors},
leavers AS (SELECT employee_id FROM least_staff WHERE left_on < DATE '2024-12-31'),
nearest AS (
    SELECT employee_id, min_by(superior_id, steps) AS new_supervisor_id, min(steps) AS steps_up
    FROM superiors WHERE steps > 0 AND superior_id NOT IN (FROM leavers) GROUP BY ALL
)
SELECT employee_id, supervisor_id AS old_supervisor_id, new_supervisor_id, steps_up
FROM least_staff ANTI JOIN leavers USING (employee_id) LEFT JOIN nearest USING (employee_id)
WHERE supervisor_id IN (FROM leavers)
