-- critical_hours: reference result over the layer CTEs of layers.sql.
SELECT event_date, event_hour, vehicle_type, total_accesses, over_capacity_count, occupancy_level FROM (SELECT h.*, CASE WHEN total_accesses >= p.p75 THEN 'Alto' WHEN total_accesses >= p.p50 THEN 'Medio' ELSE 'Bajo' END AS occupancy_level
  FROM hourly h, (SELECT quantile_cont(total_accesses, 0.5) AS p50, quantile_cont(total_accesses, 0.75) AS p75 FROM hourly) p
  WHERE over_capacity_count > 0)
ORDER BY event_date DESC, event_hour ASC, vehicle_type
