WITH ${least_payslip}
SELECT employee_id, first_name, last_name, pay_month, hours, wage, paid_leave, unpaid_leave, bonus,
       wage::DOUBLE / nullif(hours, 0) AS hourly_rate
FROM least_payslip JOIN employee USING (employee_id)
