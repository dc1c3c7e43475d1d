-- reporting_views: reference result over the layer CTEs of layers.sql.
SELECT event_date, vehicle_type, sum(total_accesses)::BIGINT AS total_accesses, sum(over_capacity_count)::BIGINT AS over_capacity_events,
  count(*) FILTER (WHERE over_capacity_count > 0 AND total_accesses >= p75) AS high_hours,
  count(*) FILTER (WHERE over_capacity_count > 0 AND total_accesses >= p50 AND total_accesses < p75) AS medium_hours,
  count(*) FILTER (WHERE over_capacity_count > 0 AND total_accesses < p50) AS low_hours
FROM hourly, (SELECT quantile_cont(total_accesses, 0.5) AS p50, quantile_cont(total_accesses, 0.75) AS p75 FROM hourly) GROUP BY event_date, vehicle_type
