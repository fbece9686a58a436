WITH ${edit_verdicts}
SELECT change_id, issued_id AS material_id, sets['quantity']::DECIMAL(18, 2) AS quantity,
       sets['price']::DECIMAL(18, 2) AS price, sets['ordered_on']::DATE AS ordered_on, violations
FROM edit_verdicts WHERE target_table = 'material' AND change_kind = 'insert'
