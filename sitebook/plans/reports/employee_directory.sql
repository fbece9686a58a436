WITH ${least_staff},
least_contractor AS (
    SELECT * FROM contractor AS c
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY c) = 1
)
SELECT e.employee_id, first_name, last_name, specialty,
       c.employee_id IS NOT NULL AS is_contractor,
       s.employee_id IS NOT NULL AS is_staff,
       EXISTS (FROM buyer WHERE buyer.employee_id = s.employee_id) AS is_buyer,
       company_id, company_name, city, hourly_rate, hired_on, left_on, supervisor_id
FROM employee AS e
LEFT JOIN least_contractor AS c ON c.employee_id = e.employee_id
LEFT JOIN least_staff AS s ON s.employee_id = e.employee_id
