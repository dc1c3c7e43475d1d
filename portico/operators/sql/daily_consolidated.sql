-- daily_consolidated: reference result over the layer CTEs of layers.sql.
SELECT event_date, year, CAST(dayofweek(event_date) AS INTEGER) AS weekday_num, weekday, is_holiday, is_vacation, vehicle_type,
  total_accesses, over_capacity_events, peak_hour, peak_value, avg_per_hour FROM daily ORDER BY event_date DESC, vehicle_type ASC NULLS FIRST, year
