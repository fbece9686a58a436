WITH RECURSIVE ${load_verdicts}
SELECT table_name, count(violations) AS rows_read,
       count(*) FILTER (violations = '') AS accepted,
       count(*) FILTER (violations <> '') AS refused
FROM (SELECT DISTINCT table_name FROM declared) LEFT JOIN load_verdicts USING (table_name)
GROUP BY ALL
