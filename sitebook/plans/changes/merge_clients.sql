WITH ${edit_verdicts},
clients AS (
    SELECT firm_client.*, latest, IF(updates IS NULL, 'kept', 'updated') AS origin
    FROM firm_client LEFT JOIN updated ON target_table = 'firm_client' AND target_id = client_id
    UNION ALL BY NAME
    SELECT issued_id AS client_id, sets AS latest, 'inserted' AS origin
    FROM edit_verdicts WHERE target_table = 'firm_client' AND issued_id IS NOT NULL
)
SELECT client_id,
       IF('last_name' IN latest, latest['last_name'], last_name) AS last_name,
       IF('first_name' IN latest, latest['first_name'], first_name) AS first_name,
       IF('title' IN latest, latest['title'], title) AS title,
       IF('phone' IN latest, latest['phone'], phone) AS phone,
       IF('email' IN latest, latest['email'], email) AS email,
       IF('street' IN latest, latest['street'], street) AS street,
       IF('city' IN latest, latest['city'], city) AS city,
       IF('postcode' IN latest, latest['postcode'], postcode) AS postcode,
       origin
FROM clients
