WITH ${purchases}
SELECT material_id, lag(material_id) OVER alike AS previous_id, order_id, price,
       (ordered_on - lag(ordered_on) OVER alike)::INT AS gap_days
FROM purchases WHERE order_id IS NOT NULL AND price IS NOT NULL AND ordered_on IS NOT NULL
WINDOW alike AS (
    PARTITION BY order_id, kind, quantity, unit, price, vendor ORDER BY ordered_on, material_id
)
QUALIFY gap_days <= 7
