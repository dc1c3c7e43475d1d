-- daily_digest: reference result over the layer CTEs of layers.sql.
SELECT event_date, year, weekday, vehicle_type, total_accesses, over_capacity_events, peak_hour, peak_value,
  CASE WHEN is_holiday THEN 'Descanso Oficial' WHEN is_vacation THEN 'Período Vacacional' ELSE 'Normal' END AS day_type
FROM daily ORDER BY event_date DESC, vehicle_type ASC NULLS FIRST, year ASC NULLS FIRST LIMIT 30
