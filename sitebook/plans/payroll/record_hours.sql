WITH ${least_staff},
${least_payslip},
monthly AS (
    SELECT employee_id, date_trunc('month', work_date)::DATE AS pay_month,
           sum(hours) AS added, count(*) AS entries
    FROM (SELECT DISTINCT * FROM hour_entry)
    JOIN least_staff USING (employee_id) SEMI JOIN employee USING (employee_id)
    WHERE hours IS NOT NULL AND work_date IS NOT NULL AND entered_by = supervisor_id
    GROUP BY ALL
),
fitting AS (
    SELECT employee_id, pay_month, coalesce(hours, 0) + added AS total, entries
    FROM monthly LEFT JOIN least_payslip USING (employee_id, pay_month)
    WHERE abs(total) <= 99999
)
SELECT employee_id, pay_month, coalesce(total, hours)::INT AS hours,
       coalesce(entries, 0) AS entries_added
FROM least_payslip FULL JOIN fitting USING (employee_id, pay_month)
