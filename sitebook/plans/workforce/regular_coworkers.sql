WITH postings AS (
    SELECT *, count(*) OVER (PARTITION BY employee_id) AS orders
    FROM (SELECT DISTINCT order_id, employee_id FROM work_assignment WHERE order_id IS NOT NULL)
)
SELECT a.employee_id AS employee_a, b.employee_id AS employee_b, count(*) AS shared_orders,
       count(*) / (max(a.orders) + max(b.orders) - count(*)) AS similarity
FROM postings AS a JOIN postings AS b ON a.order_id = b.order_id AND a.employee_id < b.employee_id
GROUP BY 1, 2 HAVING count(*) >= 3
