SELECT 'staff' AS table_name, employee_id AS row_id, 'hourly_rate' AS column_name,
       hourly_rate::DECIMAL(28, 2) AS bad_value
FROM staff WHERE hourly_rate <= 0
UNION ALL
SELECT 'staff', employee_id, 'paid_leave_days', paid_leave_days
FROM staff WHERE paid_leave_days < 0
UNION ALL
SELECT 'staff', employee_id, 'unpaid_leave_days', unpaid_leave_days
FROM staff WHERE unpaid_leave_days < 0
UNION ALL
SELECT 'equipment', equipment_id, 'price', price FROM equipment WHERE price < 0
UNION ALL
SELECT 'material', material_id, 'price', price FROM material WHERE price < 0
