WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY kind) AS holding,
           count(DISTINCT order_id) OVER () AS total
    FROM (SELECT DISTINCT order_id, kind FROM material WHERE order_id IS NOT NULL AND kind <> '')
)
SELECT a.kind AS kind_a, b.kind AS kind_b, count(*) AS order_count,
       count(*) / max(a.holding) AS confidence,
       confidence / (max(b.holding) / max(b.total)) AS lift
FROM baskets AS a JOIN baskets AS b ON a.order_id = b.order_id AND a.kind <> b.kind
GROUP BY 1, 2
HAVING count(*) >= 2 AND count(*) * 100 >= max(a.total)
