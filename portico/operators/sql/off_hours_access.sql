-- off_hours_access: reference result over the layer CTEs of layers.sql.
SELECT CAST(event_ts AS DATE) AS event_date, CAST(hour(event_ts) AS INTEGER) AS event_hour, plate, vehicle_type, count(*) AS accesses
FROM silver WHERE is_valid AND hour(event_ts) NOT BETWEEN 5 AND 22 GROUP BY ALL
ORDER BY event_date DESC, event_hour ASC, plate ASC NULLS FIRST, vehicle_type ASC NULLS FIRST LIMIT 20
