${declared},
-- The rows of all ten tables as JSON, numbered from the least upward within each table.
raw_rows AS MATERIALIZED (
    SELECT *, CASE table_name
        WHEN 'work_assignment' THEN concat(doc ->> 'order_id', '/', doc ->> 'employee_id')
        WHEN 'payslip' THEN concat(doc ->> 'employee_id', '/', doc ->> 'pay_month')
        ELSE concat(doc ->> json_keys(doc)[1])
    END AS row_key
    FROM (
        SELECT 'firm_client', row_number() OVER (ORDER BY t), to_json(t) FROM firm_client AS t
        UNION ALL
        SELECT 'job_order', row_number() OVER (ORDER BY t), to_json(t) FROM job_order AS t
        UNION ALL
        SELECT 'employee', row_number() OVER (ORDER BY t), to_json(t) FROM employee AS t
        UNION ALL
        SELECT 'contractor', row_number() OVER (ORDER BY t), to_json(t) FROM contractor AS t
        UNION ALL
        SELECT 'staff', row_number() OVER (ORDER BY t), to_json(t) FROM staff AS t
        UNION ALL
        SELECT 'buyer', row_number() OVER (ORDER BY t), to_json(t) FROM buyer AS t
        UNION ALL
        SELECT 'work_assignment', row_number() OVER (ORDER BY t), to_json(t)
        FROM work_assignment AS t
        UNION ALL
        SELECT 'payslip', row_number() OVER (ORDER BY t), to_json(t) FROM payslip AS t
        UNION ALL
        SELECT 'equipment', row_number() OVER (ORDER BY t), to_json(t) FROM equipment AS t
        UNION ALL
        SELECT 'material', row_number() OVER (ORDER BY t), to_json(t) FROM material AS t
    ) AS numbered (table_name, row_no, doc)
),
raw_cells AS MATERIALIZED (
    SELECT declared.*, row_no, row_key, nullif(doc ->> column_name, '') AS value,
           IF(column_name = 'vat_id', concat('CZ', doc ->> 'company_id'), NULL) AS due
    FROM raw_rows JOIN declared USING (table_name)
),
-- One row per stored row and row rule that it breaks.
raw_faults AS MATERIALIZED (
    SELECT *, unnest(
        ${broken_kinds}
    ) AS kind FROM raw_cells
    UNION ALL
    SELECT *, 'match' FROM raw_cells WHERE value <> due
)
