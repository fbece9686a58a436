${declared},
edits AS MATERIALIZED (
    SELECT DISTINCT *, (changed_at, change_id) AS position,
           CASE target_table
               WHEN 'firm_client' THEN client_id WHEN 'job_order' THEN order_id
               WHEN 'equipment' THEN equipment_id WHEN 'material' THEN material_id
               ELSE employee_id
           END AS target_id
    FROM record_change
),
literals AS (
    SELECT change_id, lower(entry.column_name) AS column_name, nullif(entry.literal, '') AS text,
           true AS named
    FROM (
        SELECT change_id, unnest(supplied) AS entry, generate_subscripts(supplied, 1) AS place
        FROM edits
    )
    WHERE regexp_full_match(entry.column_name, '[A-Za-z_]+')
    QUALIFY place = max(place) OVER (PARTITION BY change_id, lower(entry.column_name))
),
-- Every value column that an insert or update sets, with its converted `value` as text.
edit_cells AS MATERIALIZED (
    SELECT e.change_id, e.target_table, d.*, text, named IS NOT NULL AS named,
           CASE
               WHEN type = 'text' THEN text
               WHEN type = 'day' AND regexp_full_match(text, '[1-9][0-9]{3}([-/][0-9]{1,2}){2}')
                   THEN TRY_CAST(replace(text, '/', '-') AS DATE)::VARCHAR
               WHEN type = 'month' AND regexp_full_match(text, '[1-9][0-9]{3}[-/][0-9]{1,2}')
                   THEN TRY_CAST(replace(text, '/', '-') || '-1' AS DATE)::VARCHAR
               WHEN NOT regexp_full_match(text, ' *[+-]?[0-9]+(\.[0-9]+)? *') THEN NULL
               WHEN type = 'decimal' THEN
                   TRY_CAST(TRY_CAST(text AS DECIMAL(38, 2)) AS DECIMAL(18, 2))::VARCHAR
               WHEN type = 'int' THEN TRY_CAST(TRY_CAST(text AS DECIMAL(38, 0)) AS INT)::VARCHAR
               WHEN type = 'bigint' THEN
                   TRY_CAST(TRY_CAST(text AS DECIMAL(38, 0)) AS BIGINT)::VARCHAR
           END AS value
    FROM edits AS e
    JOIN declared AS d ON e.target_table = replace(d.table_name, 'contractor', 'employee')
    LEFT JOIN literals USING (change_id, column_name)
    WHERE type NOT IN ('id', 'issued')
      AND d.table_name NOT IN ('staff', 'work_assignment')
      AND (change_kind = 'insert'
           OR change_kind = 'update' AND literals.named AND d.table_name <> 'contractor')
)
