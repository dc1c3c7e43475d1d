-- raw_column_profile: reference result over the layer CTEs of layers.sql.
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE s IS NULL) AS nulls, count(*) FILTER (WHERE tok) AS token_nulls,
  count(*) FILTER (WHERE s IS NOT NULL AND length(trim(s, (SELECT c FROM ws))) = 0) AS blanks, count(DISTINCT s) AS distinct_values,
  CAST(max(length(s)) AS INTEGER) AS max_length
FROM (SELECT column_name, v, tok, CASE WHEN tok THEN NULL ELSE v END AS s FROM (
  SELECT column_name, v, column_name <> 'source_file' AND v IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS tok
  FROM (SELECT * FROM gate_log UNPIVOT INCLUDE NULLS (v FOR column_name IN (source_file, fecha, hora, tipo_vehiculo, placa, barra_acceso, engomado, bitacora, foto, capacidad_sobrepasada, descanso_oficial, vacacional, anio)))))
GROUP BY column_name
