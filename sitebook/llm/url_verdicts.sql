WITH rules (decision, name, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
urls AS (
    SELECT page_id,
           translate(
               regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path,
       max_by(name || prefix, length(name || prefix)) AS rule,
       coalesce(max_by(decision, length(name || prefix)), 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || name) AND starts_with(path, prefix)
GROUP BY page_id, host, path
