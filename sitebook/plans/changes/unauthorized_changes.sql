WITH ${least_staff}
SELECT DISTINCT change_id, made_by, target_table,
       CASE WHEN made_by IS NULL THEN 'no_author'
            WHEN s.employee_id IS NULL THEN 'not_buyer'
            WHEN changed_at::DATE < hired_on OR changed_at::DATE > left_on THEN 'not_employed'
       END AS reason
FROM record_change
LEFT JOIN (FROM least_staff SEMI JOIN buyer USING (employee_id)) AS s ON s.employee_id = made_by
WHERE reason IS NOT NULL
