WITH ${purchases},
${edit_verdicts},
afterwards AS (
    SELECT p.order_id, IF('price' IN latest, latest['price']::DECIMAL(18, 2), price) AS price
    FROM purchases AS p
    LEFT JOIN updated AS u ON u.target_table = 'material' AND u.target_id = p.material_id
    ANTI JOIN edits AS e
        ON e.target_table = 'material' AND change_kind = 'delete' AND e.target_id = p.material_id
    UNION ALL
    SELECT order_id, sets['price']::DECIMAL(18, 2) FROM edit_verdicts
    WHERE target_table = 'material' AND issued_id IS NOT NULL
)
SELECT order_id, coalesce(earlier, 0)::DECIMAL(28, 2) AS cost_before,
       coalesce(later, 0)::DECIMAL(28, 2) AS cost_after
FROM job_order
LEFT JOIN (SELECT order_id, sum(price) AS earlier FROM purchases GROUP BY ALL) USING (order_id)
LEFT JOIN (SELECT order_id, sum(price) AS later FROM afterwards GROUP BY ALL) USING (order_id)
