WITH ${purchases},
monthly AS (
    SELECT kind, unit, date_trunc('month', ordered_on)::DATE AS price_month,
           count(*) AS purchase_count, sum(price)::DOUBLE / sum(quantity)::DOUBLE AS unit_price
    FROM purchases
    WHERE price > 0 AND quantity > 0
      AND kind IS NOT NULL AND unit IS NOT NULL AND ordered_on IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, m.unit_price / earlier.unit_price AS price_ratio
FROM monthly AS m
LEFT JOIN monthly AS earlier ON (earlier.kind, earlier.unit) = (m.kind, m.unit)
    AND earlier.price_month + INTERVAL 1 MONTH = m.price_month
