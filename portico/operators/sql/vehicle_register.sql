-- vehicle_register: reference result over the layer CTEs of layers.sql.
, v AS (SELECT *, regexp_replace(plate, '[^\p{L}\p{Nd}]', '', 'g') AS vehicle_id FROM silver WHERE is_valid),
p AS (SELECT vehicle_id, plate FROM v GROUP BY vehicle_id, plate QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY count(*) DESC, plate) = 1),
t AS (SELECT vehicle_id, vehicle_type FROM v GROUP BY vehicle_id, vehicle_type QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY count(*) DESC, vehicle_type) = 1)
SELECT v.vehicle_id, any_value(p.plate) AS plate, count(DISTINCT v.plate) AS spellings, any_value(t.vehicle_type) AS vehicle_type, count(DISTINCT v.vehicle_type) AS types_seen,
  count(*) AS accesses, count(DISTINCT event_date) AS active_days, CAST(((20000 * count(*) FILTER (WHERE has_sticker) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(5,2)) AS sticker_pct,
  min(event_ts) AS first_access, max(event_ts) AS last_access
FROM v JOIN p ON p.vehicle_id = v.vehicle_id JOIN t ON t.vehicle_id = v.vehicle_id GROUP BY v.vehicle_id
