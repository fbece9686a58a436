WITH ${raw_faults},
rules AS (
    SELECT table_name, unnest(list_distinct([
        IF(required, 'required', NULL),
        IF(size_limit IS NOT NULL, 'size', NULL),
        IF(lowest IS NOT NULL, 'range', NULL),
        IF(parent IS NOT NULL, 'parent', NULL),
        IF(column_name IN ('email', 'phone', 'postcode', 'id_card', 'health_card'), 'format', NULL),
        IF(column_name IN ('bank_account', 'company_id'), 'checksum', NULL),
        IF(column_name = 'vat_id', 'match', NULL)
    ])) || ':' || column_name AS rule_name
    FROM declared
    UNION
    SELECT table_name, 'duplicate' FROM declared
),
broken AS (
    SELECT table_name, kind || ':' || column_name AS rule_name, row_no FROM raw_faults
    UNION ALL
    SELECT c.table_name, 'parent:' || column_name, c.row_no
    FROM raw_cells AS c ANTI JOIN raw_rows AS p ON p.table_name = c.parent AND p.row_key = c.value
    WHERE parent IS NOT NULL AND value IS NOT NULL
    UNION ALL
    SELECT table_name, 'duplicate', row_no FROM raw_rows
    WHERE NOT list_contains(string_split(row_key, '/'), '')
    QUALIFY row_no > min(row_no) OVER (PARTITION BY table_name, row_key)
)
SELECT table_name, rule_name, coalesce(size, 0) AS rows_checked, count(row_no) AS violation_count
FROM rules
LEFT JOIN (SELECT table_name, count(*) AS size FROM raw_rows GROUP BY ALL) USING (table_name)
LEFT JOIN broken USING (table_name, rule_name)
GROUP BY ALL
