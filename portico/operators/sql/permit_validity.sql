-- permit_validity: reference result over the layer CTEs of layers.sql.
SELECT CASE WHEN has_sticker THEN 'Con Engomado' ELSE 'Sin Engomado' END AS sticker_status,
  CASE WHEN has_logbook THEN 'Con Bitácora' ELSE 'Sin Bitácora' END AS logbook_status, count(*) AS records,
  count(*) FILTER (WHERE is_valid) AS valid_records, CAST(((20000 * (count(*) FILTER (WHERE is_valid)) + (count(*))) // (2 * (count(*)))) / 100.0 AS DECIMAL(5,2)) AS valid_pct
FROM silver GROUP BY has_sticker, has_logbook ORDER BY records DESC, sticker_status, logbook_status
