-- peak_hours: reference result over the layer CTEs of layers.sql.
SELECT event_hour, vehicle_type, rows_with_data, avg_accesses, max_accesses, critical_events FROM (
  SELECT event_hour, vehicle_type, count(*) AS rows_with_data, CAST(((200 * (sum(total_accesses)) + (count(*))) // (2 * (count(*)))) / 100.0 AS DECIMAL(10,2)) AS avg_accesses,
    max(total_accesses) AS max_accesses, CAST(sum(over_capacity_count) AS BIGINT) AS critical_events
  FROM hourly GROUP BY event_hour, vehicle_type)
ORDER BY critical_events DESC, avg_accesses DESC, event_hour ASC NULLS FIRST, vehicle_type ASC NULLS FIRST LIMIT 15
