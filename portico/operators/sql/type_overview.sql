-- type_overview: reference result over the layer CTEs of layers.sql.
SELECT vehicle_type, total_accesses, valid_accesses, valid_pct, first_access, last_access, active_days, over_capacity_events
FROM type_summary ORDER BY total_accesses DESC, vehicle_type ASC NULLS FIRST
