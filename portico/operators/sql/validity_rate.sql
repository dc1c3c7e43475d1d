-- validity_rate: reference result over the layer CTEs of layers.sql.
SELECT count(*) FILTER (WHERE is_valid) AS valid, count(*) AS total,
  CASE WHEN count(*) > 0 THEN CAST(((20000 * (count(*) FILTER (WHERE is_valid)) + (count(*))) // (2 * (count(*)))) / 100.0 AS DECIMAL(5,2)) END AS pct FROM silver
