WITH ${purchases}
SELECT employee_id, year(day)::INT AS spend_year,
       count(*) FILTER (is_material) AS material_count,
       coalesce(sum(price) FILTER (is_material), 0)::DECIMAL(28, 2) AS material_spend,
       count(*) FILTER (NOT is_material) AS equipment_count,
       coalesce(sum(price) FILTER (NOT is_material), 0)::DECIMAL(28, 2) AS equipment_spend
FROM (
    SELECT employee_id, ordered_on AS day, price, true AS is_material FROM purchases
    UNION ALL
    SELECT employee_id, bought_on, price, false FROM equipment
) SEMI JOIN buyer USING (employee_id)
WHERE day IS NOT NULL
GROUP BY ALL
