WITH ids AS (
    SELECT *,
           ${company_digit} AS expected_digit
    FROM (SELECT *, nullif(company_id, '') AS value FROM contractor)
)
SELECT employee_id, company_id, expected_digit,
       coalesce(value[8] = expected_digit::VARCHAR, false)::INT AS valid,
       CASE WHEN valid = 1 THEN 'ok' WHEN expected_digit IS NOT NULL THEN 'checksum'
            WHEN value IS NULL THEN 'null' ELSE 'format' END AS reason,
       nullif(vat_id, '') = concat('CZ', company_id) AS vat_matches
FROM ids
