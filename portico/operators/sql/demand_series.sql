-- demand_series: reference result over the layer CTEs of layers.sql.
, v AS (SELECT event_date, vehicle_type FROM silver WHERE is_valid),
grid AS (SELECT t.vehicle_type, d.d::DATE AS d FROM (SELECT DISTINCT vehicle_type FROM v) t,
  (SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS d FROM v) d),
n AS (SELECT g.d, g.vehicle_type, count(v.event_date) AS n FROM grid g LEFT JOIN v ON v.event_date = g.d AND v.vehicle_type = g.vehicle_type GROUP BY ALL),
w AS (SELECT a.d, a.vehicle_type, any_value(a.n) AS n, CASE WHEN count(*) = 7 THEN sum(b.n)::BIGINT END AS s
  FROM n a JOIN n b ON a.vehicle_type = b.vehicle_type AND b.d BETWEEN a.d - 6 AND a.d GROUP BY a.d, a.vehicle_type)
SELECT w.d AS series_date, w.vehicle_type, w.n AS accesses, CAST(((200 * w.s + 7) // 14) / 100.0 AS DECIMAL(10,2)) AS mean_7_days,
  CASE WHEN p.s > 0 THEN CAST(sign(w.s - p.s) * ((20000 * abs(w.s - p.s) + p.s) // (2 * p.s)) / 100.0 AS DECIMAL(10,2)) END AS year_change_pct
FROM w LEFT JOIN w p ON p.vehicle_type = w.vehicle_type AND p.d = w.d - 364
