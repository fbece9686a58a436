WITH RECURSIVE ${least_staff},
${least_payslip},
${superiors},
wages AS (
    SELECT employee_id, sum(wage) AS wage FROM least_payslip
    WHERE year(pay_month) = 2024 GROUP BY ALL
)
SELECT superior_id AS employee_id,
       coalesce(sum(wage) FILTER (steps = 0), 0)::DECIMAL(28, 2) AS own_wage,
       count(*) - 1 AS team_size,
       coalesce(sum(wage) FILTER (steps > 0), 0)::DECIMAL(28, 2) AS team_wage
FROM superiors LEFT JOIN wages USING (employee_id)
GROUP BY superior_id
