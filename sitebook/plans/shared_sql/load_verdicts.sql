${raw_faults},
sound_rows AS MATERIALIZED (SELECT * FROM raw_rows ANTI JOIN raw_faults USING (table_name, row_no)),
sound_roots AS (
    SELECT table_name, row_key FROM sound_rows WHERE table_name IN ('firm_client', 'employee')
),
kept_staff AS (
    SELECT row_key, doc ->> 'supervisor_id' AS supervisor FROM sound_rows
    WHERE table_name = 'staff' AND ('employee', row_key) IN (FROM sound_roots)
    QUALIFY row_no = min(row_no) OVER (PARTITION BY row_key)
),
stranded_staff AS (
    SELECT row_key FROM kept_staff WHERE supervisor NOT IN (SELECT row_key FROM kept_staff)
    UNION
    SELECT k.row_key FROM kept_staff AS k JOIN stranded_staff AS s ON k.supervisor = s.row_key
),
taken_staff AS (SELECT row_key FROM kept_staff ANTI JOIN stranded_staff USING (row_key)),
taken_parents (parent, value) AS (
    FROM sound_roots
    UNION ALL
    SELECT table_name, row_key FROM sound_rows
    WHERE table_name = 'job_order' AND ('firm_client', doc ->> 'client_id') IN (FROM sound_roots)
       OR table_name IN ('staff', 'buyer') AND row_key IN (FROM taken_staff)
),
first_faults AS (
    SELECT table_name, row_no, string_agg(rule, ',' ORDER BY rule) AS faults
    FROM (
        SELECT table_name, row_no, kind || ':' || column_name AS rule FROM raw_faults
        UNION ALL
        SELECT table_name, row_no, 'parent:' || column_name
        FROM raw_cells ANTI JOIN taken_parents USING (parent, value)
        WHERE parent IS NOT NULL AND value IS NOT NULL AND column_name <> 'supervisor_id'
    )
    GROUP BY ALL
),
-- Every stored row with the verdict of a checked load.
load_verdicts AS MATERIALIZED (
    SELECT table_name, row_no, doc, TRY_CAST(row_key AS BIGINT) AS row_id,
           CASE WHEN faults IS NOT NULL THEN faults
                WHEN row_no > min(row_no) OVER (PARTITION BY table_name, row_key, faults)
                    THEN 'duplicate'
                WHEN table_name = 'staff' AND row_key IN (FROM stranded_staff)
                    THEN 'parent:supervisor_id'
                ELSE ''
           END AS violations
    FROM raw_rows LEFT JOIN first_faults USING (table_name, row_no)
)
