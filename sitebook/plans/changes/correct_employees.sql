WITH ${edit_verdicts},
corrected AS (
    SELECT employee_id,
           IF('last_name' IN latest, latest['last_name'], last_name) AS last_name,
           IF('first_name' IN latest, latest['first_name'], first_name) AS first_name,
           IF('title' IN latest, latest['title'], title) AS title,
           IF('specialty' IN latest, latest['specialty'], specialty) AS specialty,
           IF('phone' IN latest, latest['phone'], phone) AS phone,
           IF('email' IN latest, latest['email'], email) AS email,
           IF('bank_account' IN latest, latest['bank_account'], bank_account) AS bank_account,
           IF('payment_symbol' IN latest, latest['payment_symbol']::BIGINT, payment_symbol)
               AS payment_symbol,
           coalesce(updates, 0) AS updates_applied
    FROM employee LEFT JOIN updated ON target_table = 'employee' AND target_id = employee_id
)
SELECT * EXCLUDE (updates_applied, value),
       ${account_holds}::INT AS account_valid,
       updates_applied
FROM (SELECT *, bank_account AS value FROM corrected)
