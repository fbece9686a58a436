WITH ${edit_verdicts},
remaining AS (
    SELECT q.*, latest, IF(updates IS NULL, 'kept', 'updated') AS origin
    FROM equipment AS q
    LEFT JOIN updated AS u ON u.target_table = 'equipment' AND u.target_id = q.equipment_id
    ANTI JOIN edits AS e
        ON e.target_table = 'equipment' AND change_kind = 'delete' AND e.target_id = q.equipment_id
    UNION ALL BY NAME
    SELECT issued_id AS equipment_id, employee_id, sets AS latest, 'inserted' AS origin
    FROM edit_verdicts WHERE target_table = 'equipment' AND issued_id IS NOT NULL
)
SELECT equipment_id, employee_id,
       IF('kind' IN latest, latest['kind'], kind) AS kind,
       IF('price' IN latest, latest['price']::DECIMAL(18, 2), price) AS price,
       IF('state' IN latest, latest['state'], state) AS state,
       IF('bought_on' IN latest, latest['bought_on']::DATE, bought_on) AS bought_on,
       origin
FROM remaining
