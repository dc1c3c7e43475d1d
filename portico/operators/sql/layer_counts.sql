-- layer_counts: reference result over the layer CTEs of layers.sql.
SELECT 'bronce' AS layer, (SELECT count(*) FROM gate_log) AS total
UNION ALL SELECT 'plata', (SELECT count(*) FROM silver) UNION ALL SELECT 'oro_accesos_hora', (SELECT count(*) FROM hourly)
