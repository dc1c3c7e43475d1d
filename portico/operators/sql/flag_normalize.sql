-- flag_normalize: reference result over the layer CTEs of layers.sql.
SELECT field, raw_value,
  coalesce(lower(trim(raw_value, (SELECT c FROM ws))) IN ('sí', 'si', 'yes', 'true', '1', 'verdadero'), false) AS value,
  raw_value IS NULL OR lower(trim(raw_value, (SELECT c FROM ws))) IN ('sí', 'si', 'yes', 'true', '1', 'verdadero', 'no', 'false', '0', 'falso') AS recognised,
  count(*) AS rows
FROM (SELECT 'engomado' AS field, engomado AS raw_value FROM raw_lines UNION ALL SELECT 'bitacora', bitacora FROM raw_lines
  UNION ALL SELECT 'capacidad_sobrepasada', capacidad_sobrepasada FROM raw_lines UNION ALL SELECT 'descanso_oficial', descanso_oficial FROM raw_lines
  UNION ALL SELECT 'vacacional', vacacional FROM raw_lines)
GROUP BY field, raw_value
