WITH RECURSIVE ${load_verdicts}
SELECT row_id AS client_id, violations = '' AS accepted, violations
FROM load_verdicts WHERE table_name = 'firm_client'
