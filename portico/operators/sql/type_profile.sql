-- type_profile: reference result over the layer CTEs of layers.sql.
SELECT vehicle_type, total_accesses, valid_accesses, invalid_accesses, valid_pct, first_access, last_access, active_days,
  CASE WHEN active_days > 0 THEN CAST(((200 * (total_accesses) + (active_days)) // (2 * (active_days))) / 100.0 AS DECIMAL(10,2)) END AS avg_per_day,
  sticker_accesses, logbook_accesses, holiday_accesses, vacation_accesses, over_capacity_events,
  CASE WHEN total_accesses > 0 THEN CAST(((20000 * (over_capacity_events) + (total_accesses)) // (2 * (total_accesses))) / 100.0 AS DECIMAL(5,2)) END AS critical_pct
FROM type_summary ORDER BY total_accesses DESC, vehicle_type ASC NULLS FIRST
