-- gate_year_parse: reference result over the layer CTEs of layers.sql.
SELECT field, raw_value, CASE WHEN regexp_full_match(raw_value, '[0-9]+') THEN TRY_CAST(raw_value AS INTEGER) END AS value, count(*) AS rows
FROM (SELECT 'barra_acceso' AS field, barra_acceso AS raw_value FROM raw_lines UNION ALL SELECT 'anio', anio FROM raw_lines)
GROUP BY field, raw_value
