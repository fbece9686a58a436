WITH ${least_payslip},
${edit_verdicts},
sound AS (
    SELECT change_id, change_kind, position, employee_id, sets['pay_month']::DATE AS pay_month, sets
    FROM edit_verdicts
    WHERE target_table = 'payslip' AND violations = '' AND sets['pay_month'] IS NOT NULL
),
applied AS (
    SELECT employee_id, pay_month, list(sets ORDER BY position) AS steps
    FROM (
        SELECT sound.* FROM sound LEFT JOIN least_payslip AS p USING (employee_id, pay_month)
        QUALIFY (change_kind = 'update') = (
            p.employee_id IS NOT NULL
            OR count(*) FILTER (change_kind = 'insert') OVER (
                PARTITION BY employee_id, pay_month ORDER BY position
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) > 0
        )
    )
    GROUP BY ALL
)
SELECT employee_id, pay_month,
       list_prepend(hours, [s['hours']::INT FOR s IN steps IF 'hours' IN s])[-1] AS hours,
       list_prepend(wage, [s['wage']::DECIMAL(18, 2) FOR s IN steps IF 'wage' IN s])[-1] AS wage,
       list_prepend(paid_leave, [s['paid_leave']::INT FOR s IN steps IF 'paid_leave' IN s])[-1]
           AS paid_leave,
       list_prepend(
           unpaid_leave, [s['unpaid_leave']::INT FOR s IN steps IF 'unpaid_leave' IN s]
       )[-1] AS unpaid_leave,
       list_prepend(bonus, [s['bonus']::BIGINT FOR s IN steps IF 'bonus' IN s])[-1] AS bonus,
       coalesce(len(steps), 0) AS edits_applied
FROM least_payslip FULL JOIN applied USING (employee_id, pay_month)
