WITH RECURSIVE ${load_verdicts}
SELECT employee_id, pay_month, hours, wage, bonus, violations = '' AS accepted, violations
FROM load_verdicts
JOIN (SELECT *, row_number() OVER (ORDER BY p) AS row_no FROM payslip AS p) USING (row_no)
WHERE table_name = 'payslip'
