-- vacation_comparison: reference result over the layer CTEs of layers.sql.
SELECT CASE WHEN is_vacation THEN 'Período Vacacional' ELSE 'Período Lectivo' END AS period, count(*) AS records,
  CAST(((200 * (sum(total_accesses)) + (count(*))) // (2 * (count(*)))) / 100.0 AS DECIMAL(10,2)) AS avg_accesses, CAST(sum(total_accesses) AS BIGINT) AS total_accesses,
  CAST(sum(over_capacity_events) AS BIGINT) AS critical_events FROM daily GROUP BY is_vacation
