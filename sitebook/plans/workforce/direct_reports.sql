WITH ${least_staff}
SELECT s.employee_id, s.supervisor_id, boss.last_name AS supervisor_last_name,
       (SELECT count(*) FROM least_staff AS r
        WHERE r.supervisor_id = s.employee_id AND r.employee_id <> r.supervisor_id) AS report_count
FROM least_staff AS s
LEFT JOIN (FROM employee SEMI JOIN staff USING (employee_id)) AS boss
    ON boss.employee_id = s.supervisor_id
