-- anomalies: reference result over the layer CTEs of layers.sql.
SELECT event_ts, plate, vehicle_type, validation_errors, duplicate_marker FROM silver
WHERE NOT is_valid OR duplicate_marker = 'DUPLICADO' ORDER BY event_ts DESC NULLS FIRST LIMIT 20
