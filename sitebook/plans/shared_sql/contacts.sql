contacts AS (
    SELECT client_id, 'email ' || translate(
        trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS contact
    FROM firm_client WHERE trim(email, ' ') <> ''
    UNION ALL
    SELECT client_id, 'phone ' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) AS contact
    FROM firm_client WHERE length(contact) = 15
)
