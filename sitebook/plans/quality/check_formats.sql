WITH ${raw_faults}
SELECT table_name, TRY_CAST(row_key AS BIGINT) AS row_id, column_name, value AS bad_value
FROM raw_faults WHERE kind = 'format'
