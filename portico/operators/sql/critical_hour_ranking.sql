-- critical_hour_ranking: reference result over the layer CTEs of layers.sql.
SELECT event_hour, count(*) AS critical_rows, CAST(((200 * (sum(over_capacity_count)) + (count(*))) // (2 * (count(*)))) / 100.0 AS DECIMAL(10,2)) AS avg_critical_events,
  array_to_string(list_sort(list_distinct(list(vehicle_type))), ', ') AS types_affected
FROM hourly WHERE over_capacity_count > 0 GROUP BY event_hour ORDER BY avg_critical_events DESC, event_hour LIMIT 10
