-- validation_summary: reference result over the layer CTEs of layers.sql.
SELECT count(*) AS total_records, count(*) FILTER (WHERE is_valid) AS valid_records,
  count(*) FILTER (WHERE NOT is_valid) AS invalid_records,
  CASE WHEN count(*) = 0 THEN CAST(0 AS DECIMAL(5,2)) ELSE CAST(((20000 * (count(*) FILTER (WHERE is_valid)) + (count(*))) // (2 * (count(*)))) / 100.0 AS DECIMAL(5,2)) END AS valid_pct,
  count(*) FILTER (WHERE duplicate_marker = 'DUPLICADO') AS duplicates,
  count(DISTINCT vehicle_type) AS distinct_types, count(DISTINCT plate) AS distinct_plates,
  strftime(min(event_date), '%Y-%m-%d') || ' a ' || strftime(max(event_date), '%Y-%m-%d') AS date_range
FROM conformed
