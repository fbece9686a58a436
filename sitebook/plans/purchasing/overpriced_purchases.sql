WITH ${purchases}
SELECT material_id, employee_id, kind, price::DOUBLE / quantity::DOUBLE AS unit_price,
       median(unit_price) OVER (PARTITION BY kind, unit, year(ordered_on)) AS median_unit_price
FROM purchases
WHERE price > 0 AND quantity > 0
  AND kind IS NOT NULL AND unit IS NOT NULL AND ordered_on IS NOT NULL
QUALIFY unit_price > 3 * median_unit_price
