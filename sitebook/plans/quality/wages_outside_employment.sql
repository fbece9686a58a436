WITH ${least_staff},
${least_payslip}
SELECT employee_id, pay_month, wage,
       CASE WHEN date_diff('month', pay_month, hired_on) > 0 THEN 'before_hiring'
            WHEN date_diff('month', left_on, pay_month) > 0 THEN 'after_leaving'
       END AS reason
FROM least_payslip JOIN least_staff USING (employee_id)
WHERE wage > 0 AND reason IS NOT NULL
