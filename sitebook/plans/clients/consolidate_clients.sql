WITH RECURSIVE ${similar_pairs},
${contacts},
matches AS (
    SELECT DISTINCT unnest([client_a, client_b]) AS client_id,
                    unnest([client_b, client_a]) AS other_id
    FROM similar_pairs
    JOIN contacts AS a ON a.client_id = client_a
    JOIN contacts AS b ON b.client_id = client_b AND b.contact = a.contact
),
reached AS (
    SELECT client_id, client_id AS origin FROM firm_client
    UNION
    SELECT other_id, origin FROM reached JOIN matches USING (client_id) WHERE origin < other_id
),
counted AS (
    SELECT client_id, min(origin) AS survivor_id, count(DISTINCT order_id) AS orders_before
    FROM reached LEFT JOIN job_order USING (client_id) GROUP BY client_id
)
SELECT *, IF(client_id = survivor_id, sum(orders_before) OVER (PARTITION BY survivor_id), 0)::BIGINT
              AS orders_after
FROM counted
