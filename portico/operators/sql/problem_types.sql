-- problem_types: reference result over the layer CTEs of layers.sql.
SELECT vehicle_type, over_capacity_events, CAST(((20000 * (over_capacity_events) + (total_accesses)) // (2 * (total_accesses))) / 100.0 AS DECIMAL(5,2)) AS critical_pct
FROM type_summary WHERE over_capacity_events > 0 ORDER BY over_capacity_events DESC, vehicle_type ASC NULLS FIRST
