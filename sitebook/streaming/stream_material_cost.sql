WITH ${purchases}
SELECT order_id, city, count(*) AS purchase_count, sum(price)::DECIMAL(28, 2) AS material_cost,
       max(ordered_on) AS last_ordered_on
FROM job_order JOIN purchases USING (order_id)
GROUP BY ALL
