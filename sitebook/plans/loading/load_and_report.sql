WITH RECURSIVE ${load_verdicts},
taken AS (
    SELECT table_name, row_id, doc ->> 'city' AS city,
           (doc ->> 'order_id')::BIGINT AS order_id, (doc ->> 'employee_id')::BIGINT AS employee_id
    FROM load_verdicts WHERE violations = ''
),
bought AS (
    SELECT DISTINCT * FROM material
    WHERE material_id IN (SELECT row_id FROM taken WHERE table_name = 'material')
),
sites AS (SELECT order_id, city FROM taken WHERE table_name = 'job_order'),
postings AS (SELECT order_id, employee_id FROM taken WHERE table_name = 'work_assignment')
SELECT report, row_id, amount::DECIMAL(28, 2) AS amount
FROM (
    SELECT 'order_materials' AS report, material_id AS row_id, price AS amount
    FROM bought WHERE order_id = 1
    UNION
    SELECT 'costly_equipment_buyers', employee_id, NULL FROM equipment
    WHERE price > 10000
      AND equipment_id IN (SELECT row_id FROM taken WHERE table_name = 'equipment')
    UNION
    SELECT 'workers_in_city', employee_id, NULL
    FROM postings JOIN sites USING (order_id) WHERE city = 'Brno'
    UNION
    SELECT 'material_cost_per_order', order_id, sum(price) FROM bought GROUP BY order_id
    UNION
    SELECT 'orders_per_employee', employee_id, count(postings.order_id)
    FROM taken LEFT JOIN postings USING (employee_id)
    WHERE table_name = 'employee' GROUP BY employee_id
    UNION
    SELECT 'assigned_employees', employee_id, NULL FROM postings
    UNION
    SELECT 'staff_in_order_cities', employee_id, NULL
    FROM taken SEMI JOIN sites USING (city) WHERE table_name = 'staff'
)
