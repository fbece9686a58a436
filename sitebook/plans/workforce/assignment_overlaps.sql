WITH periods AS (
    SELECT order_id, employee_id, date_from, least(date_to, DATE '2024-12-31') AS last_day
    FROM work_assignment AS w
    QUALIFY row_number() OVER (PARTITION BY order_id, employee_id ORDER BY w) = 1
        AND date_from IS NOT NULL
)
SELECT employee_id, a.order_id AS order_a, b.order_id AS order_b,
       greatest(a.date_from, b.date_from) AS overlap_from,
       least(a.last_day, b.last_day) AS overlap_to,
       (overlap_to - overlap_from + 1)::INT AS overlap_days
FROM periods AS a JOIN periods AS b USING (employee_id)
WHERE a.order_id < b.order_id AND overlap_days > 0
