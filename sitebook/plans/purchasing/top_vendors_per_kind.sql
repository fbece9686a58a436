WITH ${purchases},
spending AS (
    SELECT lower(trim(kind, ' ')) AS kind, lower(trim(vendor, ' ')) AS vendor, sum(price) AS spent
    FROM purchases WHERE price > 0 GROUP BY 1, 2
)
SELECT kind,
       (row_number() OVER (PARTITION BY kind ORDER BY spent DESC, vendor))::INT AS vendor_rank,
       vendor, spent::DECIMAL(28, 2) AS spend,
       spent::DOUBLE / (sum(spent) OVER (PARTITION BY kind))::DOUBLE AS spend_share
FROM spending WHERE kind <> '' AND vendor <> ''
QUALIFY vendor_rank <= 3
