WITH ${purchases}
SELECT (3 - grouping(spend_year) - grouping(city) - grouping(kind))::INT AS detail,
       spend_year, city, kind, count(*) AS purchase_count,
       coalesce(sum(price), 0)::DECIMAL(28, 2) AS spend
FROM (SELECT *, year(ordered_on)::INT AS spend_year FROM purchases JOIN job_order USING (order_id))
GROUP BY ROLLUP (spend_year, city, kind)
HAVING count(*) > 0
