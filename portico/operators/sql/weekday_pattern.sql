-- weekday_pattern: reference result over the layer CTEs of layers.sql.
SELECT weekday, vehicle_type, count(*) AS days, CAST(((200 * (sum(total_accesses)) + (count(*))) // (2 * (count(*)))) / 100.0 AS DECIMAL(10,2)) AS avg_accesses,
  CAST(sum(total_accesses) AS BIGINT) AS total_accesses, CAST(sum(over_capacity_events) AS BIGINT) AS critical_events
FROM daily WHERE weekday IS NOT NULL GROUP BY weekday, vehicle_type
ORDER BY list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], weekday), total_accesses DESC, vehicle_type
