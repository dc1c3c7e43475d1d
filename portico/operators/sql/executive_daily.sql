-- executive_daily: reference result over the layer CTEs of layers.sql.
SELECT event_date, count(DISTINCT vehicle_type) AS vehicle_types, CAST(sum(total_accesses) AS BIGINT) AS total_accesses,
  max(peak_value) AS max_per_hour, CAST(((200 * (sum(CAST(avg_per_hour * 100 AS BIGINT))) + (count(avg_per_hour) * 100)) // (2 * (count(avg_per_hour) * 100))) / 100.0 AS DECIMAL(10,2)) AS avg_per_hour,
  count(*) FILTER (WHERE over_capacity_events > 0) AS types_over_capacity
FROM daily GROUP BY event_date ORDER BY event_date DESC LIMIT 30
