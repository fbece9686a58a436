WITH ${least_payslip},
payees AS (
    SELECT *,
           ${account_holds} AS payable
    FROM (SELECT *, bank_account AS value FROM employee)
)
SELECT employee_id, pay_month, bank_account, payment_symbol,
       (wage::DECIMAL(28, 2) + coalesce(bonus, 0))::DECIMAL(28, 2) AS amount,
       CASE WHEN NOT payable THEN 'bad_account' WHEN amount > 0 THEN 'pay'
            ELSE 'nothing_due' END AS outcome
FROM least_payslip JOIN payees USING (employee_id)
WHERE wage IS NOT NULL
