-- hour_alerts: reference result over the layer CTEs of layers.sql.
SELECT event_date, event_hour, vehicle_type, total_accesses, over_capacity_count,
  CASE WHEN over_capacity_count > 0 THEN 'CRÍTICO - SOBREPASADO' WHEN total_accesses > 50 THEN 'ALTO' WHEN total_accesses > 30 THEN 'MEDIO' ELSE 'BAJO' END AS alert_level
FROM hourly ORDER BY over_capacity_count DESC, total_accesses DESC, event_date ASC NULLS FIRST, event_hour ASC NULLS FIRST, vehicle_type ASC NULLS FIRST, year ASC NULLS FIRST LIMIT 20
