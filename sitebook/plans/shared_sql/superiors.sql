-- Everyone on each worker's chain of supervisors, themselves included. Needs least_staff.
superiors AS (
    SELECT employee_id, employee_id AS superior_id, supervisor_id AS next_id, 0 AS steps,
           [employee_id] AS seen
    FROM least_staff
    UNION ALL
    SELECT c.employee_id, s.employee_id, s.supervisor_id, steps + 1,
           list_append(seen, s.employee_id)
    FROM superiors AS c JOIN least_staff AS s ON s.employee_id = c.next_id
    WHERE NOT list_contains(seen, s.employee_id)
)
