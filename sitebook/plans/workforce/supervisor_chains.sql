WITH RECURSIVE ${least_staff},
${superiors}
SELECT employee_id,
       CASE WHEN next_id IS NULL THEN 'top' WHEN list_contains(seen, next_id) THEN 'cycle'
            ELSE 'broken' END AS chain_end,
       IF(chain_end = 'cycle', NULL, superior_id) AS top_id,
       IF(chain_end = 'cycle', NULL, steps) AS depth
FROM superiors
QUALIFY steps = max(steps) OVER (PARTITION BY employee_id)
