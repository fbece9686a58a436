WITH ${covered_days},
runs AS (
    SELECT employee_id, min(day) AS busy_from, max(day) AS busy_to,
           count(DISTINCT order_id) AS order_count
    FROM (
        SELECT *, day - (dense_rank() OVER (PARTITION BY employee_id ORDER BY day))::INT AS run
        FROM covered_days
    )
    GROUP BY employee_id, run
)
SELECT *, (busy_from - lag(busy_to) OVER (PARTITION BY employee_id ORDER BY busy_from) - 1)::INT
    AS idle_days_before
FROM runs
