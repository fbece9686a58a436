WITH ${edit_verdicts},
deciding AS (
    FROM edit_verdicts
    WHERE target_table = 'job_order' AND change_kind = 'update' AND violations = ''
      AND 'status' IN sets
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY position DESC) = 1
)
SELECT o.order_id, IF(d.change_id IS NULL, status, sets['status']) AS status, d.changed_at
FROM job_order AS o LEFT JOIN deciding AS d USING (order_id)
ANTI JOIN edits AS e
    ON e.target_table = 'job_order' AND e.change_kind = 'delete' AND e.order_id = o.order_id
