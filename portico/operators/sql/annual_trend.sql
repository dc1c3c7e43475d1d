-- annual_trend: reference result over the layer CTEs of layers.sql.
SELECT year, vehicle_type, count(DISTINCT event_date) AS unique_days, CAST(sum(total_accesses) AS BIGINT) AS total_accesses,
  CAST(((200 * (sum(total_accesses)) + (count(*))) // (2 * (count(*)))) / 100.0 AS DECIMAL(10,2)) AS avg_per_day, CAST(sum(over_capacity_events) AS BIGINT) AS critical_events
FROM daily GROUP BY year, vehicle_type ORDER BY year DESC NULLS LAST, total_accesses DESC, vehicle_type
