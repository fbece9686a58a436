WITH ${raw_faults}
SELECT c.table_name, column_name, value::BIGINT AS missing_id, parent AS parent_table,
       count(*) AS row_count
FROM raw_cells AS c ANTI JOIN raw_rows AS p ON p.table_name = c.parent AND p.row_key = c.value
WHERE parent IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
