-- resend_overlap: reference result over the layer CTEs of layers.sql.
, lines AS (SELECT source_file, CAST(to_json([fecha, hora, tipo_vehiculo, placa, barra_acceso, engomado, bitacora, foto, capacidad_sobrepasada, descanso_oficial, vacacional, anio]) AS VARCHAR) AS line FROM raw_lines),
held AS (SELECT DISTINCT source_file, line FROM lines),
found AS (
  SELECT l.source_file, regexp_replace(l.source_file, '_reenvio\.csv$', '.csv') AS original_file, count(*) AS lines, count(h.line) AS repeated_lines
  FROM lines l LEFT JOIN held h ON h.source_file = regexp_replace(l.source_file, '_reenvio\.csv$', '.csv') AND h.line = l.line
  WHERE l.source_file LIKE '%\_reenvio.csv' ESCAPE '\' GROUP BY ALL
  UNION ALL
  SELECT source_file, source_file, count(*), count(*) - count(DISTINCT line) FROM lines
  WHERE source_file NOT LIKE '%\_reenvio.csv' ESCAPE '\'
    AND source_file IN (SELECT source_file FROM file_deliveries GROUP BY source_file HAVING count(*) > 1) GROUP BY source_file)
SELECT *, lines - repeated_lines AS new_lines FROM found
