clients AS (
    SELECT client_id, lower(trim(street, ' ')) AS street, lower(trim(city, ' ')) AS city,
           lower(trim(first_name, ' ')) || ' ' || lower(trim(last_name, ' ')) AS name
    FROM firm_client AS c WHERE '' NOT IN (first_name, last_name, c.street, c.city)
),
-- DuckDB counts edits in bytes, so each pair's code points are first replaced by single bytes.
pairs AS (
    SELECT a.client_id AS client_a, b.client_id AS client_b, a.name AS name_a, b.name AS name_b,
           array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS letters,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM clients AS a JOIN clients AS b USING (street, city)
    WHERE a.client_id < b.client_id
),
similar_pairs AS (
    SELECT client_a, client_b,
           levenshtein(translate(name_a, letters, bytes), translate(name_b, letters, bytes))::INT
               AS distance
    FROM pairs WHERE distance <= 2
)
