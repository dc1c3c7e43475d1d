-- peak_occupancy: reference result over the layer CTEs of layers.sql.
, v AS (SELECT event_date, event_ts, plate FROM silver WHERE is_valid),
moments AS (SELECT event_date, event_ts AS moment FROM v UNION SELECT event_date, event_date::TIMESTAMP FROM v),
inside AS (SELECT m.event_date, m.moment, count(DISTINCT v.plate) AS n FROM moments m JOIN v ON v.event_ts <= m.moment AND v.event_ts > m.moment - INTERVAL 4 HOUR GROUP BY ALL)
SELECT a.event_date, a.accesses, i.n AS peak_vehicles, i.moment AS peak_at FROM (SELECT event_date, count(*) AS accesses FROM v GROUP BY ALL) a
JOIN (SELECT * FROM inside QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY n DESC, moment) = 1) i ON i.event_date = a.event_date
