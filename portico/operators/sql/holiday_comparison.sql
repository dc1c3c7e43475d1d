-- holiday_comparison: reference result over the layer CTEs of layers.sql.
SELECT 'Descanso Oficial' AS day_type, count(*) AS records,
  CASE WHEN count(*) > 0 THEN CAST(((200 * (sum(total_accesses)) + (count(*))) // (2 * (count(*)))) / 100.0 AS DECIMAL(10,2)) END AS avg_accesses,
  CAST(sum(total_accesses) AS BIGINT) AS total_accesses, CAST(sum(over_capacity_events) AS BIGINT) AS critical_events FROM daily WHERE is_holiday
UNION ALL
SELECT 'Día Normal' AS day_type, count(*) AS records,
  CASE WHEN count(*) > 0 THEN CAST(((200 * (sum(total_accesses)) + (count(*))) // (2 * (count(*)))) / 100.0 AS DECIMAL(10,2)) END AS avg_accesses,
  CAST(sum(total_accesses) AS BIGINT) AS total_accesses, CAST(sum(over_capacity_events) AS BIGINT) AS critical_events FROM daily WHERE NOT is_holiday
