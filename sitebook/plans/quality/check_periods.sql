SELECT 'job_order' AS table_name, concat(order_id) AS row_key,
       start_date AS first_day, end_date AS last_day
FROM job_order WHERE end_date < start_date
UNION ALL
SELECT 'staff', concat(employee_id), hired_on, left_on FROM staff WHERE left_on < hired_on
UNION ALL
SELECT 'work_assignment', concat(order_id, '/', employee_id), date_from, date_to
FROM work_assignment WHERE date_to < date_from
