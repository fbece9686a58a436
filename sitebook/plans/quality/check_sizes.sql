WITH ${raw_faults}
SELECT table_name, row_key, column_name, size_limit,
       length(IF(type = 'text', value, ltrim(value, '-')))::INT AS actual_size
FROM raw_faults WHERE kind = 'size'
