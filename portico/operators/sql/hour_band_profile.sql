-- hour_band_profile: reference result over the layer CTEs of layers.sql.
SELECT CAST(hour(event_ts) AS INTEGER) AS event_hour,
  CASE WHEN hour(event_ts) >= 6 AND hour(event_ts) < 9 THEN 'Matutina (6-9)' WHEN hour(event_ts) >= 9 AND hour(event_ts) < 12 THEN 'Mañana (9-12)'
       WHEN hour(event_ts) >= 12 AND hour(event_ts) < 15 THEN 'Mediodía (12-15)' WHEN hour(event_ts) >= 15 AND hour(event_ts) < 18 THEN 'Tarde (15-18)'
       ELSE 'Nocturno' END AS band,
  count(*) AS total_accesses, count(DISTINCT CAST(event_ts AS DATE)) AS unique_days
FROM silver WHERE is_valid GROUP BY hour(event_ts) ORDER BY event_hour
