WITH RECURSIVE ${load_verdicts}
SELECT row_id AS order_id, (doc ->> 'client_id')::BIGINT AS client_id,
       violations = '' AS accepted, violations
FROM load_verdicts WHERE table_name = 'job_order'
