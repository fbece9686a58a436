SELECT entry_id, employee_id, order_id, work_date, hours,
       IF(count(w.order_id) = 0, 'not_assigned', 'outside_period') AS reason
FROM hour_entry LEFT JOIN work_assignment AS w USING (employee_id, order_id)
WHERE employee_id IS NOT NULL AND order_id IS NOT NULL AND work_date IS NOT NULL
GROUP BY entry_id, employee_id, order_id, work_date, hours
HAVING count(*) FILTER (work_date BETWEEN date_from AND coalesce(date_to, work_date)) = 0
