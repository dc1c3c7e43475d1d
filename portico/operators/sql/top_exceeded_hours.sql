-- top_exceeded_hours: reference result over the layer CTEs of layers.sql.
SELECT event_date, event_hour, vehicle_type, total_accesses FROM hourly WHERE over_capacity_count > 0
ORDER BY over_capacity_count DESC, event_date ASC NULLS FIRST, event_hour ASC NULLS FIRST, vehicle_type ASC NULLS FIRST, year ASC NULLS FIRST LIMIT 10
