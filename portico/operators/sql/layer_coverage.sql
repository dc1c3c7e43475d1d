-- layer_coverage: reference result over the layer CTEs of layers.sql.
SELECT 'BRONCE - Datos Raw' AS layer, count(*) AS total_records,
  min(CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(split_part(d, '-', 1) AS INTEGER), CAST(split_part(d, '-', 2) AS INTEGER), CAST(split_part(d, '-', 3) AS INTEGER)))
           WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(split_part(d, '/', 3) AS INTEGER), CAST(split_part(d, '/', 1) AS INTEGER), CAST(split_part(d, '/', 2) AS INTEGER))) END) AS min_date,
  max(CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(split_part(d, '-', 1) AS INTEGER), CAST(split_part(d, '-', 2) AS INTEGER), CAST(split_part(d, '-', 3) AS INTEGER)))
           WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(split_part(d, '/', 3) AS INTEGER), CAST(split_part(d, '/', 1) AS INTEGER), CAST(split_part(d, '/', 2) AS INTEGER))) END) AS max_date
FROM (SELECT _fecha AS d FROM stripped)
UNION ALL SELECT 'PLATA - Datos Limpios', count(*), min(event_date), max(event_date) FROM silver
UNION ALL SELECT 'ORO - Accesos por Hora', count(*), min(event_date), max(event_date) FROM hourly
UNION ALL SELECT 'ORO - Ocupación Diaria', count(*), min(event_date), max(event_date) FROM daily
UNION ALL SELECT 'ORO - Resumen Tipo Vehículo', count(*), min(first_access), max(last_access) FROM type_summary
