WITH ${purchases},
${least_staff},
bought AS (SELECT order_id, sum(price) AS spent FROM purchases GROUP BY ALL),
worked AS (
    SELECT order_id, sum(hours) AS booked, sum(hours::HUGEINT * hourly_rate) AS earned
    FROM (SELECT DISTINCT * FROM hour_entry) JOIN least_staff USING (employee_id)
    WHERE entered_by = supervisor_id GROUP BY ALL
),
crews AS (SELECT order_id, count(DISTINCT employee_id) AS crew FROM work_assignment GROUP BY ALL)
SELECT order_id, coalesce(spent, 0)::DECIMAL(28, 2) AS material_cost,
       coalesce(booked, 0)::BIGINT AS labour_hours,
       coalesce(earned, 0)::DECIMAL(28, 2) AS labour_cost,
       (material_cost + labour_cost)::DECIMAL(28, 2) AS total_cost, coalesce(crew, 0) AS crew_size
FROM job_order
LEFT JOIN bought USING (order_id) LEFT JOIN worked USING (order_id) LEFT JOIN crews USING (order_id)
