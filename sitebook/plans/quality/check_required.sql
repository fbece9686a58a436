WITH ${raw_faults}
SELECT table_name, row_key, column_name FROM raw_faults WHERE kind = 'required'
