-- hourly_listing: reference result over the layer CTEs of layers.sql.
SELECT event_date, event_hour, vehicle_type, total_accesses, over_capacity_count, is_holiday, is_vacation FROM hourly
ORDER BY event_date, event_hour, vehicle_type, year
