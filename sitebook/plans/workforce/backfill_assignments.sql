WITH gaps AS (
    SELECT order_id, employee_id, min(work_date) AS first_day, max(work_date) AS last_day,
           count(DISTINCT entry_id) AS entry_count
    FROM hour_entry AS h
    WHERE employee_id IS NOT NULL AND order_id IS NOT NULL AND work_date IS NOT NULL
      AND NOT EXISTS (
          FROM work_assignment AS w
          WHERE w.order_id = h.order_id AND w.employee_id = h.employee_id
            AND work_date BETWEEN date_from AND coalesce(date_to, DATE '9999-12-31')
      )
    GROUP BY ALL
),
least_assignment AS (
    SELECT *, true AS stored FROM work_assignment AS w
    QUALIFY row_number() OVER (PARTITION BY order_id, employee_id ORDER BY w) = 1
),
judged AS (
    SELECT *,
           CASE WHEN order_id NOT IN (SELECT order_id FROM job_order)
                     OR employee_id NOT IN (SELECT employee_id FROM employee) THEN 'refused'
                WHEN stored THEN 'widened'
                ELSE 'added'
           END AS outcome
    FROM gaps LEFT JOIN least_assignment USING (order_id, employee_id)
)
SELECT order_id, employee_id,
       IF(outcome = 'refused', NULL, least(date_from, first_day)) AS date_from,
       CASE outcome
           WHEN 'added' THEN last_day WHEN 'widened' THEN IF(date_to < last_day, last_day, date_to)
       END AS date_to,
       CASE outcome WHEN 'added' THEN 'booked hours' WHEN 'widened' THEN work_kind END AS work_kind,
       entry_count, outcome
FROM judged
