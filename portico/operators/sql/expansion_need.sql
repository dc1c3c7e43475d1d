-- expansion_need: reference result over the layer CTEs of layers.sql.
SELECT CASE WHEN is_vacation THEN 'Período Vacacional' WHEN is_holiday THEN 'Descanso Oficial' ELSE 'Período Lectivo Normal' END AS period,
  CAST(sum(total_accesses) AS BIGINT) AS total_accesses, CAST(sum(over_capacity_events) AS BIGINT) AS critical_events,
  CASE WHEN sum(total_accesses) > 0 THEN CAST(((20000 * (sum(over_capacity_events)) + (sum(total_accesses))) // (2 * (sum(total_accesses)))) / 100.0 AS DECIMAL(5,2)) END AS critical_pct
FROM daily GROUP BY is_holiday, is_vacation ORDER BY critical_events DESC, period, total_accesses
