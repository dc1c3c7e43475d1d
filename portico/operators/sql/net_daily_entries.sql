-- net_daily_entries: reference result over the layer CTEs of layers.sql.
SELECT event_date, recorded_accesses, net_accesses,
  CAST(((20000 * (recorded_accesses - net_accesses) + net_accesses) // (2 * net_accesses)) / 100.0 AS DECIMAL(10,2)) AS inflation_pct
FROM (SELECT event_date, count(*) AS recorded_accesses, count(DISTINCT (plate, event_ts)) AS net_accesses FROM silver WHERE is_valid GROUP BY ALL)
