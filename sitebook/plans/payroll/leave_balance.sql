WITH ${least_staff},
${least_payslip}
SELECT employee_id, year(pay_month)::INT AS leave_year,
       coalesce(sum(paid_leave), 0)::BIGINT AS paid_taken,
       coalesce(sum(unpaid_leave), 0)::BIGINT AS unpaid_taken,
       (8 * max(paid_leave_days)::DECIMAL(28, 2) - paid_taken)::DECIMAL(28, 2) AS paid_left,
       (8 * max(unpaid_leave_days)::DECIMAL(28, 2) - unpaid_taken)::DECIMAL(28, 2) AS unpaid_left
FROM least_payslip JOIN least_staff USING (employee_id)
GROUP BY employee_id, leave_year
