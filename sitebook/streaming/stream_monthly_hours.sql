WITH ${least_staff},
entries AS (
    SELECT DISTINCT hour_entry.*,
           coalesce(hours IS NOT NULL AND entered_by = supervisor_id, false) AS accepted
    FROM hour_entry LEFT JOIN least_staff USING (employee_id)
)
SELECT employee_id, date_trunc('month', work_date)::DATE AS pay_month,
       coalesce(sum(hours) FILTER (accepted), 0)::BIGINT AS hours,
       count(*) FILTER (accepted) AS accepted_entries,
       count(*) FILTER (NOT accepted) AS refused_entries
FROM entries WHERE employee_id IS NOT NULL AND work_date IS NOT NULL
GROUP BY ALL
