WITH ${purchases}
SELECT material_id, order_id, ordered_on, row_number() OVER turn AS purchase_no,
       (sum(coalesce(price, 0)) OVER turn)::DECIMAL(28, 2) AS running_cost
FROM purchases WHERE order_id IS NOT NULL AND ordered_on IS NOT NULL
WINDOW turn AS (PARTITION BY order_id ORDER BY ordered_on, material_id)
