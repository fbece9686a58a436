WITH RECURSIVE ${contacts},
links AS (
    SELECT DISTINCT a.client_id, b.client_id AS other_id
    FROM contacts AS a JOIN contacts AS b USING (contact)
),
reached AS (
    SELECT client_id, client_id AS origin FROM firm_client
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (client_id) WHERE origin < other_id
)
SELECT client_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM reached GROUP BY client_id
