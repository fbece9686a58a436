WITH ${least_staff},
months AS (
    SELECT unnest(range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE
        AS month_start
)
SELECT month_start, specialty,
       count(*) FILTER (left_on IS NULL OR left_on > last_day(month_start)) AS headcount,
       count(*) FILTER (hired_on >= month_start) AS hires,
       count(*) FILTER (left_on BETWEEN month_start AND last_day(month_start)) AS leavers
FROM least_staff JOIN employee USING (employee_id) JOIN months ON hired_on <= last_day(month_start)
WHERE left_on IS NULL OR left_on >= hired_on
GROUP BY month_start, specialty
HAVING headcount + hires + leavers > 0
