WITH ${edit_verdicts},
remaining AS (
    SELECT o.*, latest, IF(updates IS NULL, 'kept', 'updated') AS origin
    FROM job_order AS o
    LEFT JOIN updated AS u ON u.target_table = 'job_order' AND u.target_id = o.order_id
    ANTI JOIN edits AS e
        ON e.target_table = 'job_order' AND e.change_kind = 'delete' AND e.target_id = o.order_id
    UNION ALL BY NAME
    SELECT issued_id AS order_id, client_id, sets AS latest, 'inserted' AS origin
    FROM edit_verdicts WHERE target_table = 'job_order' AND issued_id IS NOT NULL
)
SELECT order_id, client_id,
       IF('street' IN latest, latest['street'], street) AS street,
       IF('city' IN latest, latest['city'], city) AS city,
       IF('postcode' IN latest, latest['postcode'], postcode) AS postcode,
       IF('start_date' IN latest, latest['start_date']::DATE, start_date) AS start_date,
       IF('end_date' IN latest, latest['end_date']::DATE, end_date) AS end_date,
       IF('description' IN latest, latest['description'], description) AS description,
       IF('status' IN latest, latest['status'], status) AS status,
       IF('last_modified' IN latest, latest['last_modified']::DATE, last_modified) AS last_modified,
       origin
FROM remaining
