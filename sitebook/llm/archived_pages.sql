WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS body,
           IF(strlen(body) >= 1000, max(page_id) OVER (PARTITION BY body), page_id) AS original
    FROM pages
)
SELECT page_id, strlen(body) AS payload_bytes, sha1(body) AS payload_digest,
       IF(original = page_id, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
