WITH ${edit_cells}
SELECT change_id, column_name,
       CASE WHEN type NOT IN ('day', 'month') THEN value::DECIMAL(28, 2) END AS number_value,
       CASE WHEN type IN ('day', 'month') THEN value::DATE END AS date_value,
       CASE WHEN text IS NULL THEN 'null' WHEN value IS NULL THEN 'failed' ELSE 'ok' END AS outcome
FROM edit_cells WHERE named AND type <> 'text'
