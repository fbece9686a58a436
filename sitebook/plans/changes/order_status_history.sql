WITH ${edit_verdicts},
statuses AS (
    SELECT order_id, nullif(status, '') AS status, NULL AS changed_at, NULL AS change_id
    FROM job_order
    UNION ALL
    SELECT order_id, sets['status'], changed_at, change_id
    FROM edit_verdicts SEMI JOIN job_order USING (order_id)
    WHERE target_table = 'job_order' AND change_kind = 'update' AND violations = ''
      AND 'status' IN sets
),
versions AS (
    FROM statuses
    QUALIFY change_id IS NULL OR status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT order_id, (row_number() OVER turn)::INT AS version_no, status,
       changed_at AS valid_from, lead(changed_at) OVER turn AS valid_to
FROM versions
WINDOW turn AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, change_id)
