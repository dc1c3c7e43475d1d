-- daily_listing: reference result over the layer CTEs of layers.sql.
SELECT event_date, vehicle_type, total_accesses, over_capacity_events, weekday, avg_per_hour, peak_hour, peak_value FROM daily
ORDER BY event_date DESC, vehicle_type, year
