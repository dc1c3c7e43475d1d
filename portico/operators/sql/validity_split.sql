-- validity_split: reference result over the layer CTEs of layers.sql.
SELECT is_valid, count(*) AS records, CAST(((20000 * (count(*)) + ((SELECT count(*) FROM silver))) // (2 * ((SELECT count(*) FROM silver)))) / 100.0 AS DECIMAL(5,2)) AS pct FROM silver GROUP BY is_valid ORDER BY is_valid DESC
