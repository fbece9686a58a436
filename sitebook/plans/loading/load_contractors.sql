WITH RECURSIVE ${load_verdicts}
SELECT row_id AS employee_id, doc ->> 'company_id' AS company_id, doc ->> 'vat_id' AS vat_id,
       doc ->> 'company_name' AS company_name,
       (NOT contains(violations, 'checksum'))::INT AS company_id_valid,
       violations = '' AS accepted, violations
FROM load_verdicts WHERE table_name = 'contractor'
