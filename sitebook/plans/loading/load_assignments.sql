WITH RECURSIVE ${load_verdicts}
SELECT (doc ->> 'order_id')::BIGINT AS order_id, (doc ->> 'employee_id')::BIGINT AS employee_id,
       (doc ->> 'date_from')::DATE AS date_from, (doc ->> 'date_to')::DATE AS date_to,
       violations = '' AS accepted, violations
FROM load_verdicts WHERE table_name = 'work_assignment'
