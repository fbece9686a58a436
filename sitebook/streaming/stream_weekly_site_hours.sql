WITH entries AS (
    SELECT DISTINCT *, date_trunc('week', work_date)::DATE AS week_start,
           entered_at >= week_start + INTERVAL 9 DAY AS late
    FROM hour_entry
    WHERE order_id IS NOT NULL AND employee_id IS NOT NULL
      AND work_date IS NOT NULL AND hours IS NOT NULL
)
SELECT order_id, week_start, coalesce(sum(hours) FILTER (NOT late), 0)::BIGINT AS hours,
       count(DISTINCT employee_id) FILTER (NOT late) AS worker_count,
       coalesce(sum(hours) FILTER (late), 0)::BIGINT AS late_hours
FROM entries GROUP BY ALL
