WITH RECURSIVE ${least_staff},
${superiors}
SELECT employee_id, list_min(seen) AS cycle_id, len(seen) AS cycle_length
FROM superiors WHERE next_id = employee_id
