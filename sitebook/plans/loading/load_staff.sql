WITH RECURSIVE ${load_verdicts}
SELECT row_id AS employee_id, (doc ->> 'supervisor_id')::BIGINT AS supervisor_id,
       (doc ->> 'hourly_rate')::BIGINT AS hourly_rate, violations = '' AS accepted, violations
FROM load_verdicts WHERE table_name = 'staff'
