WITH ${edit_cells},
tested (table_name, row_id, column_name, value) AS (
    SELECT 'employee', employee_id, 'bank_account', nullif(bank_account, '') FROM employee
    UNION ALL
    SELECT 'contractor', employee_id, 'company_id', nullif(company_id, '') FROM contractor
    UNION ALL
    SELECT 'record_change', change_id, column_name, text FROM edit_cells
    WHERE named AND column_name IN ('bank_account', 'company_id')
)
SELECT table_name, row_id, column_name, value AS checked_value, IF(
    column_name = 'bank_account',
    ${account_holds},
    coalesce(TRY_CAST(value[8] AS INT) =
        ${company_digit}, false)
)::INT AS valid
FROM tested
