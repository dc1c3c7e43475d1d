-- top_plates: reference result over the layer CTEs of layers.sql.
SELECT v.plate, v.total_accesses, v.unique_days, v.first_access, v.last_access, f.vehicle_type FROM (
  SELECT plate, count(*) AS total_accesses, count(DISTINCT CAST(event_ts AS DATE)) AS unique_days, min(event_ts) AS first_access, max(event_ts) AS last_access
  FROM silver WHERE is_valid GROUP BY plate) v
JOIN (SELECT plate, arg_min(vehicle_type, event_ts) AS vehicle_type FROM silver GROUP BY plate) f ON v.plate = f.plate
ORDER BY v.total_accesses DESC, v.plate LIMIT 10
