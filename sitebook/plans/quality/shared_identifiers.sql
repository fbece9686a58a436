SELECT column_name, shared_value, count(*) AS employee_count, min(employee_id) AS first_employee_id
FROM (
    SELECT 'bank_account' AS column_name, bank_account AS shared_value, employee_id FROM employee
    UNION SELECT 'payment_symbol', payment_symbol::VARCHAR, employee_id FROM employee
    UNION SELECT 'health_card', health_card, employee_id FROM staff
    UNION SELECT 'id_card', id_card, employee_id FROM staff
    UNION SELECT 'company_id', company_id, employee_id FROM contractor
)
WHERE employee_id IS NOT NULL AND shared_value <> ''
GROUP BY ALL HAVING count(*) > 1
