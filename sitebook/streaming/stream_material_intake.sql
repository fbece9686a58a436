WITH ${raw_faults},
broken AS (
    SELECT row_key::BIGINT AS material_id, kind || ':' || column_name AS rule
    FROM raw_faults WHERE table_name = 'material'
    UNION
    SELECT material_id, 'parent:order_id' FROM material ANTI JOIN job_order USING (order_id)
    WHERE order_id IS NOT NULL
    UNION
    SELECT material_id, 'parent:employee_id' FROM material ANTI JOIN buyer USING (employee_id)
    WHERE employee_id IS NOT NULL
)
SELECT material_id, count(rule) = 0 AS accepted,
       coalesce(string_agg(rule, ',' ORDER BY rule), '') AS violations
FROM (SELECT DISTINCT material_id FROM material) LEFT JOIN broken USING (material_id)
GROUP BY material_id
