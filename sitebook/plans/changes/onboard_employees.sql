WITH ${edit_verdicts},
inserts AS (
    SELECT v.*, faults AS company_faults,
           coalesce(map_contains(sets, 'payment_symbol'), false) AS has_symbol,
           list_has_any(map_keys(sets), ['company_id', 'vat_id', 'company_name']) AS has_company
    FROM edit_verdicts AS v
    LEFT JOIN listed_faults AS f ON f.change_id = v.change_id AND f.table_name = 'contractor'
    WHERE target_table = 'employee' AND change_kind = 'insert'
)
SELECT change_id, issued_id AS employee_id,
       CASE WHEN violations <> '' THEN NULL
            WHEN has_symbol THEN sets['payment_symbol']::BIGINT
            ELSE 9999999 + row_number() OVER (PARTITION BY violations, has_symbol ORDER BY position)
       END AS payment_symbol,
       CASE WHEN violations <> '' THEN 'refused' WHEN NOT has_company THEN 'employee'
            WHEN company_faults IS NULL THEN 'contractor' ELSE 'contractor_refused' END AS outcome,
       IF(violations = '' AND has_company, coalesce(company_faults, ''), violations) AS violations
FROM inserts
