-- One row per order, worker and day of their assignments up to the end of 2024.
covered_days AS (
    SELECT DISTINCT order_id, employee_id, date_from + offset_days::INT AS day
    FROM (
        SELECT *, unnest(range(least(date_to, DATE '2024-12-31') - date_from + 1)) AS offset_days
        FROM work_assignment
        WHERE order_id IS NOT NULL AND employee_id IS NOT NULL
    )
)
