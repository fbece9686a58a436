SELECT DISTINCT material_id, kind, quantity, unit, price
FROM material JOIN job_order USING (order_id)
WHERE order_id = 1
