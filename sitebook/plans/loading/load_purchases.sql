WITH RECURSIVE ${load_verdicts}
SELECT table_name, row_id, violations = '' AS accepted, violations
FROM load_verdicts WHERE table_name IN ('buyer', 'equipment', 'material')
