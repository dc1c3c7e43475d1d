-- insight_report: reference result over the layer CTEs of layers.sql.
, v AS (SELECT * FROM silver WHERE is_valid),
days AS (SELECT event_year, event_date, count(*) AS n, isodow(event_date) >= 6 AS weekend, avg(is_holiday::INT) > 0.5 AS holiday FROM v GROUP BY ALL),
sums AS (SELECT event_year, sum(n) FILTER (WHERE weekend) * count(*) FILTER (WHERE NOT weekend) AS w, sum(n) FILTER (WHERE NOT weekend) * count(*) FILTER (WHERE weekend) AS d,
  sum(n) FILTER (WHERE holiday) * count(*) FILTER (WHERE NOT holiday) AS h, sum(n) FILTER (WHERE NOT holiday) * count(*) FILTER (WHERE holiday) AS o FROM days GROUP BY ALL),
hours AS (SELECT event_year, event_hour FROM v GROUP BY event_year, event_hour QUALIFY row_number() OVER (PARTITION BY event_year ORDER BY count(*) DESC, event_hour) = 1),
types AS (SELECT event_year, vehicle_type, count(*) AS n FROM v GROUP BY event_year, vehicle_type QUALIFY row_number() OVER (PARTITION BY event_year ORDER BY count(*) DESC, vehicle_type) = 1),
plates AS (SELECT event_year, sum(n) AS n FROM (SELECT event_year, plate, count(*) AS n FROM v GROUP BY event_year, plate QUALIFY row_number() OVER (PARTITION BY event_year ORDER BY count(*) DESC) <= 10) GROUP BY ALL),
years AS (SELECT event_year, count(*) AS n, count(DISTINCT (event_date, event_hour)) AS hours, count(*) FILTER (WHERE has_sticker) AS s FROM v GROUP BY ALL)
SELECT y.event_year, CAST(((200 * y.n + y.hours) // (2 * y.hours)) / 100.0 AS DECIMAL(10,2)) AS avg_per_hour, hours.event_hour AS busiest_hour, types.vehicle_type AS top_type,
  CAST(((20000 * types.n + y.n) // (2 * y.n)) / 100.0 AS DECIMAL(5,2)) AS top_type_pct,
  CASE WHEN d > 0 THEN CAST(sign(w - d) * ((20000 * abs(w - d) + d) // (2 * d)) / 100.0 AS DECIMAL(10,2)) END AS weekend_change_pct,
  CASE WHEN o > 0 THEN CAST(sign(h - o) * ((20000 * abs(h - o) + o) // (2 * o)) / 100.0 AS DECIMAL(10,2)) END AS holiday_change_pct,
  CAST(((20000 * y.s + y.n) // (2 * y.n)) / 100.0 AS DECIMAL(5,2)) AS sticker_pct, CAST(((20000 * plates.n + y.n) // (2 * y.n)) / 100.0 AS DECIMAL(5,2)) AS top_plates_pct
FROM years y JOIN sums USING (event_year) JOIN hours USING (event_year) JOIN types USING (event_year) JOIN plates USING (event_year)
