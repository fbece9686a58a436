WITH ${raw_faults}
SELECT table_name, row_key, count(*) AS row_count, count(DISTINCT doc::VARCHAR) AS variants
FROM raw_rows
WHERE NOT list_contains(string_split(row_key, '/'), '')
GROUP BY ALL HAVING count(*) > 1
