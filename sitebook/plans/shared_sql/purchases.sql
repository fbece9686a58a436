purchases AS (SELECT DISTINCT * FROM material)
