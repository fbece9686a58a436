WITH ${purchases}
SELECT client_id, count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (end_date IS NULL) AS open_orders,
       coalesce(sum(price), 0)::DECIMAL(28, 2) AS material_cost,
       max(ordered_on) AS last_purchase_on, rank() OVER (ORDER BY material_cost DESC) AS cost_rank
FROM firm_client LEFT JOIN job_order USING (client_id) LEFT JOIN purchases USING (order_id)
GROUP BY client_id
