-- Each slip's least row. DuckDB orders a row by its columns, nulls last.
least_payslip AS (
    SELECT * FROM payslip AS p
    WHERE employee_id IS NOT NULL AND pay_month IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id, pay_month ORDER BY p) = 1
)
