WITH ${covered_days}
SELECT order_id, max(crew) AS peak_crew, first(day ORDER BY crew DESC, day) AS peak_on,
       sum(crew)::BIGINT AS person_days, sum(contractors)::BIGINT AS contractor_days
FROM (
    SELECT order_id, day, count(*) AS crew,
           count(*) FILTER (employee_id IN (SELECT employee_id FROM contractor)) AS contractors
    FROM covered_days GROUP BY order_id, day
)
GROUP BY order_id
