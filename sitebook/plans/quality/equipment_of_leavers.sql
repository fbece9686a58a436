WITH ${least_staff}
SELECT employee_id, left_on, count(*) AS piece_count,
       coalesce(sum(price), 0)::DECIMAL(28, 2) AS total_price
FROM least_staff JOIN equipment USING (employee_id)
WHERE left_on < DATE '2024-12-31'
GROUP BY ALL
