${edit_cells},
stored_keys (table_name, id) AS (
    SELECT 'firm_client', client_id FROM firm_client
    UNION SELECT 'job_order', order_id FROM job_order
    UNION SELECT 'employee', employee_id FROM employee
    UNION SELECT 'buyer', employee_id FROM buyer
    UNION SELECT 'equipment', equipment_id FROM equipment
    UNION SELECT 'material', material_id FROM material
),
edit_faults AS (
    SELECT change_id, table_name, column_name, unnest(IF(
        text IS NOT NULL AND value IS NULL,
        ['type'],
        ${broken_kinds}
    )) AS kind
    FROM edit_cells
    UNION ALL
    SELECT change_id, vat.table_name, vat.column_name, 'match'
    FROM edit_cells AS vat JOIN edit_cells AS company USING (change_id)
    WHERE vat.column_name = 'vat_id' AND company.column_name = 'company_id'
      AND vat.value <> concat('CZ', company.value)
    UNION ALL
    SELECT change_id, d.table_name, column_name,
           CASE WHEN type = 'issued' THEN IF(target_id IS NULL, NULL, 'identity')
                WHEN (to_json(e) ->> column_name) IS NULL THEN 'required'
                WHEN k.id IS NULL THEN 'parent'
           END
    FROM edits AS e
    JOIN declared AS d ON d.table_name = e.target_table AND type IN ('id', 'issued')
    LEFT JOIN stored_keys AS k
        ON k.table_name = parent AND k.id = (to_json(e) ->> column_name)::BIGINT
    WHERE change_kind = 'insert' OR target_table = 'payslip'
),
listed_faults AS (
    SELECT change_id, table_name,
           string_agg(kind || ':' || column_name, ',' ORDER BY kind, column_name) AS faults
    FROM edit_faults GROUP BY ALL
),
-- Every edit with the rules it breaks and the values it sets. Accepted inserts get an issued id.
edit_verdicts AS MATERIALIZED (
    SELECT e.*, coalesce(faults, '') AS violations, sets,
           CASE WHEN change_kind = 'insert' AND faults IS NULL THEN
               row_number() OVER (PARTITION BY target_table, change_kind, faults ORDER BY position)
               + (SELECT coalesce(max(id), 0) FROM stored_keys WHERE table_name = target_table)
           END AS issued_id
    FROM edits AS e
    LEFT JOIN listed_faults AS f ON f.change_id = e.change_id AND f.table_name = e.target_table
    LEFT JOIN (
        SELECT change_id, map_from_entries(list((column_name, value))) AS sets
        FROM edit_cells WHERE named GROUP BY ALL
    ) AS s ON s.change_id = e.change_id
),
-- The latest value of every column that accepted updates set, per row.
updated AS MATERIALIZED (
    SELECT target_table, target_id, updates, latest
    FROM (
        SELECT target_table, target_id, count(*) AS updates FROM edit_verdicts
        WHERE change_kind = 'update' AND violations = '' GROUP BY ALL
    )
    LEFT JOIN (
        SELECT target_table, target_id, map_from_entries(list((column_name, value))) AS latest
        FROM (
            SELECT v.target_table, target_id, column_name, last(value ORDER BY position) AS value
            FROM edit_verdicts AS v JOIN edit_cells USING (change_id)
            WHERE change_kind = 'update' AND violations = '' GROUP BY ALL
        )
        GROUP BY ALL
    ) USING (target_table, target_id)
)
