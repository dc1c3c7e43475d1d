-- usage_cube: reference result over the layer CTEs of layers.sql.
SELECT event_year, month, vehicle_type, time_band, count(*) AS accesses, count(DISTINCT plate) AS vehicles, count(DISTINCT event_date) AS active_days,
  count(*) FILTER (WHERE over_capacity) AS over_capacity_events
FROM (SELECT *, month(event_date)::INT AS month FROM silver WHERE is_valid) GROUP BY CUBE (event_year, month, vehicle_type, time_band)
