WITH ${least_staff},
months AS (
    SELECT unnest(range(DATE '2022-01-01', DATE '2025-02-01', INTERVAL 1 MONTH))::DATE AS pay_month
)
SELECT employee_id, pay_month
FROM least_staff SEMI JOIN employee USING (employee_id)
JOIN months ON greatest(hired_on, pay_month) <= least(left_on, last_day(pay_month))
WHERE hired_on IS NOT NULL
EXCEPT
SELECT employee_id, date_trunc('month', pay_month)::DATE FROM payslip
