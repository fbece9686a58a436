WITH RECURSIVE ${load_verdicts}
SELECT employee_id, (NOT contains(violations, 'checksum'))::INT AS account_valid,
       CASE WHEN violations = '' AND payment_symbol IS NULL THEN 9999999
           + row_number() OVER (PARTITION BY violations, payment_symbol ORDER BY employee_id)
           ELSE payment_symbol
       END AS payment_symbol,
       violations = '' AS accepted, violations
FROM load_verdicts JOIN employee ON employee_id = row_id
WHERE table_name = 'employee'
