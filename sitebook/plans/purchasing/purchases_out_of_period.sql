WITH ${purchases},
${least_staff}
SELECT material_id, reason, days::INT AS days_off
FROM (
    SELECT material_id, start_date - ordered_on AS before_start, ordered_on - end_date AS after_end,
           hired_on - ordered_on AS before_hiring, ordered_on - left_on AS after_leaving
    FROM purchases LEFT JOIN job_order USING (order_id) LEFT JOIN least_staff USING (employee_id)
) UNPIVOT (days FOR reason IN (before_start, after_end, before_hiring, after_leaving))
WHERE days > 0
