WITH ${least_staff},
${least_payslip}
SELECT employee_id, pay_month, hours, hourly_rate, (hours * hourly_rate)::DECIMAL(18, 2) AS wage
FROM least_payslip AS p JOIN least_staff USING (employee_id)
WHERE p.wage IS NULL AND hours BETWEEN 0 AND 99999 AND hourly_rate BETWEEN 1 AND 99999999
