WITH accounts AS (
    SELECT employee_id, value,
           regexp_full_match(value, '([0-9]{2,6}-)?[0-9]{1,10}/[0-9]{4}') AS well_formed,
           string_split(split_part(value, '/', 1), '-') AS pieces,
           ${account_holds} AS holds
    FROM (SELECT employee_id, nullif(bank_account, '') AS value FROM employee)
)
SELECT employee_id,
       CASE WHEN well_formed THEN lpad(coalesce(pieces[-2], ''), 10, '0') END AS account_prefix,
       CASE WHEN well_formed THEN lpad(pieces[-1], 10, '0') END AS account_number,
       holds::INT AS valid,
       CASE WHEN holds THEN 'ok' WHEN well_formed THEN 'checksum'
            WHEN value IS NULL THEN 'null' ELSE 'format' END AS reason
FROM accounts
