-- Each person's least staff row. DuckDB orders a row by its columns, nulls last.
least_staff AS (
    SELECT * FROM staff AS s
    WHERE employee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY s) = 1
)
