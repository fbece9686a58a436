WITH ${least_payslip},
-- Whole hellers, since DuckDB would divide decimals as doubles.
rates AS (
    SELECT employee_id, pay_month,
           ((wage::DECIMAL(28, 2) * 200)::HUGEINT + hours) // (2 * hours::HUGEINT) AS hellers,
           (hellers::DECIMAL(28, 0) * 0.01)::DECIMAL(18, 2) AS rate
    FROM least_payslip WHERE hours > 0 AND wage > 0
)
SELECT employee_id, pay_month, lag(pay_month) OVER turn AS previous_month,
       lag(rate) OVER turn AS old_rate, rate AS new_rate
FROM rates
WINDOW turn AS (PARTITION BY employee_id ORDER BY pay_month)
QUALIFY old_rate <> new_rate
