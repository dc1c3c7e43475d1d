-- Reference definition of the layers in plain SQL (DuckDB dialect), written independently
-- of the Spark operators so tests can compare the two.  Input: the gate_log table.
-- A list of CTEs; a report's SELECT follows it.
ws AS (
  -- Unicode white space removed from both ends of a value.
  SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)
      ||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)
      ||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)
      ||chr(8239)||chr(8287)||chr(12288) AS c
),
raw_lines AS (
  SELECT source_file,
    CASE WHEN fecha IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE fecha END AS fecha,
    CASE WHEN hora IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE hora END AS hora,
    CASE WHEN tipo_vehiculo IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE tipo_vehiculo END AS tipo_vehiculo,
    CASE WHEN placa IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE placa END AS placa,
    CASE WHEN barra_acceso IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE barra_acceso END AS barra_acceso,
    CASE WHEN engomado IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE engomado END AS engomado,
    CASE WHEN bitacora IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE bitacora END AS bitacora,
    CASE WHEN foto IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE foto END AS foto,
    CASE WHEN capacidad_sobrepasada IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE capacidad_sobrepasada END AS capacidad_sobrepasada,
    CASE WHEN descanso_oficial IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE descanso_oficial END AS descanso_oficial,
    CASE WHEN vacacional IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE vacacional END AS vacacional,
    CASE WHEN anio IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE anio END AS anio
  FROM gate_log
),
stripped AS (
  SELECT r.*,
    trim(fecha, ws.c) AS _fecha,
    trim(hora, ws.c) AS _hora,
    replace(replace(lower(trim(tipo_vehiculo, ws.c)), 'á', 'a'), 'ó', 'o') AS _vt,
    upper(trim(placa, ws.c)) AS _plate,
    lower(trim(engomado, ws.c)) AS _f1, lower(trim(bitacora, ws.c)) AS _f2,
    lower(trim(capacidad_sobrepasada, ws.c)) AS _f3, lower(trim(descanso_oficial, ws.c)) AS _f4,
    lower(trim(vacacional, ws.c)) AS _f5
  FROM raw_lines r, ws
),
parts AS (
  SELECT *,
    CASE WHEN regexp_full_match(_fecha, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN string_split(_fecha, '-') END AS _dp,
    CASE WHEN regexp_full_match(_hora, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN string_split(_hora, ':') END AS _tp
  FROM stripped
),
nums AS (
  SELECT *,
    CAST(_dp[1] AS INTEGER) AS _y, CAST(_dp[2] AS INTEGER) AS _mo, CAST(_dp[3] AS INTEGER) AS _d,
    CAST(_tp[1] AS INTEGER) AS _h, CAST(_tp[2] AS INTEGER) AS _mi, CAST(_tp[3] AS INTEGER) AS _s
  FROM parts
),
typed AS (
  SELECT *,
    CASE WHEN _y >= 1 THEN try(make_date(_y, _mo, _d)) END AS event_date,
    CASE WHEN _h <= 23 AND _mi <= 59 AND _s <= 59 THEN _h END AS event_hour,
    CASE _vt WHEN 'sedan' THEN 'sedan' WHEN 'moto' THEN 'moto' WHEN 'motocicleta' THEN 'moto'
      WHEN 'camioneta' THEN 'camioneta' WHEN 'camión' THEN 'carga' WHEN 'carga' THEN 'carga'
      WHEN 'suv' THEN 'suv' WHEN 'minibus' THEN 'minibus' WHEN 'pickup' THEN 'camioneta'
      WHEN 'auto' THEN 'sedan' WHEN 'automóvil' THEN 'sedan' END AS _vt_exact,
    CASE WHEN contains(_vt, 'sedan') THEN 'sedan' WHEN contains(_vt, 'moto') THEN 'moto'
      WHEN contains(_vt, 'motocicleta') THEN 'moto' WHEN contains(_vt, 'camioneta') THEN 'camioneta'
      WHEN contains(_vt, 'camión') THEN 'carga' WHEN contains(_vt, 'carga') THEN 'carga'
      WHEN contains(_vt, 'suv') THEN 'suv' WHEN contains(_vt, 'minibus') THEN 'minibus'
      WHEN contains(_vt, 'pickup') THEN 'camioneta' WHEN contains(_vt, 'auto') THEN 'sedan'
      WHEN contains(_vt, 'automóvil') THEN 'sedan' END AS _vt_contains,
    CASE WHEN length(_plate) > 0 THEN _plate END AS plate
  FROM nums
),
fields AS (
  SELECT source_file, event_date, event_hour,
    CASE WHEN event_date IS NOT NULL AND event_hour IS NOT NULL THEN make_timestamp(_y, _mo, _d, _h, _mi, _s) END AS event_ts,
    CASE WHEN tipo_vehiculo IS NULL OR length(_vt) = 0 THEN NULL ELSE coalesce(_vt_exact, _vt_contains, _vt) END AS vehicle_type,
    CASE WHEN tipo_vehiculo IS NULL OR length(_vt) = 0 THEN 'tipo_vehiculo_vacio'
         WHEN coalesce(_vt_exact, _vt_contains) IS NULL THEN 'tipo_vehiculo_no_reconocido: ' || tipo_vehiculo END AS _type_error,
    plate,
    CASE WHEN plate IS NULL THEN 'placa_vacia'
         WHEN length(plate) < 4 THEN 'placa_muy_corta'
         WHEN length(plate) > 20 THEN 'placa_muy_larga'
         WHEN NOT regexp_matches(plate, '\pL') OR NOT regexp_matches(plate, '\p{Nd}') THEN 'placa_formato_inválido' END AS _plate_error,
    CASE WHEN regexp_full_match(barra_acceso, '[0-9]+') THEN TRY_CAST(barra_acceso AS INTEGER) END AS gate,
    coalesce(_f1 IN ('sí', 'si', 'yes', 'true', '1', 'verdadero'), false) AS has_sticker,
    coalesce(_f2 IN ('sí', 'si', 'yes', 'true', '1', 'verdadero'), false) AS has_logbook,
    foto AS photo,
    coalesce(_f3 IN ('sí', 'si', 'yes', 'true', '1', 'verdadero'), false) AS over_capacity,
    coalesce(_f4 IN ('sí', 'si', 'yes', 'true', '1', 'verdadero'), false) AS is_holiday,
    coalesce(_f5 IN ('sí', 'si', 'yes', 'true', '1', 'verdadero'), false) AS is_vacation,
    CASE WHEN regexp_full_match(anio, '[0-9]+') THEN TRY_CAST(anio AS INTEGER) END AS year,
    fecha IS NULL OR hora IS NULL AS _ts_missing,
    tipo_vehiculo AS _raw_type, placa AS _raw_plate, fecha AS _raw_fecha, hora AS _raw_hora
  FROM typed
),
conformed AS (
  SELECT source_file, event_date, event_hour, event_ts, vehicle_type, plate, gate, has_sticker,
    has_logbook, photo, over_capacity, is_holiday, is_vacation, year,
    _errs IS NULL AS is_valid,
    _errs AS validation_errors,
    CASE WHEN count(*) OVER (PARTITION BY plate, event_ts) > 1 THEN 'DUPLICADO' END AS duplicate_marker,
    dayname(event_date) AS weekday,
    CASE WHEN event_hour >= 6 AND event_hour < 9 THEN 'Matutina (6-9)'
         WHEN event_hour >= 9 AND event_hour < 12 THEN 'Mañana (9-12)'
         WHEN event_hour >= 12 AND event_hour < 15 THEN 'Mediodía (12-15)'
         WHEN event_hour >= 15 AND event_hour < 18 THEN 'Tarde (15-18)'
         WHEN event_hour >= 18 AND event_hour < 21 THEN 'Atardecer (18-21)'
         ELSE 'Nocturno (21-6)' END AS time_band,
    _refused
  FROM (
    SELECT *,
      CASE WHEN len(list_filter([_ts_err, _type_error, _plate_error], lambda x: x IS NOT NULL)) > 0
           THEN list_filter([_ts_err, _type_error, _plate_error], lambda x: x IS NOT NULL) END AS _errs,
      event_ts IS NULL OR plate IS NULL OR length(plate) > 20 OR year IS NULL
        OR coalesce(length(vehicle_type) > 50, false) OR coalesce(length(photo) > 255, false) AS _refused
    FROM (
      SELECT *, CASE WHEN _ts_missing THEN 'fecha_o_hora_vacia' WHEN event_ts IS NULL THEN 'timestamp_parsing_error' END AS _ts_err
      FROM fields
    )
  )
),
silver AS (
  SELECT * EXCLUDE (_refused), year(event_date) AS event_year FROM conformed WHERE NOT _refused
),
hourly AS (
  SELECT event_date, event_hour, vehicle_type, count(*) AS total_accesses,
    CAST(count(*) FILTER (WHERE over_capacity) AS BIGINT) AS over_capacity_count,
    bool_or(is_holiday) AS is_holiday, bool_or(is_vacation) AS is_vacation, year
  FROM silver WHERE is_valid
  GROUP BY event_date, event_hour, vehicle_type, year
),
daily AS (
  SELECT event_date, vehicle_type, CAST(sum(total_accesses) AS BIGINT) AS total_accesses,
    CAST(sum(over_capacity_count) AS BIGINT) AS over_capacity_events,
    bool_or(is_holiday) AS is_holiday, bool_or(is_vacation) AS is_vacation,
    dayname(event_date) AS weekday, year,
    CAST(((200 * sum(total_accesses) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(10,2)) AS avg_per_hour,
    arg_max(event_hour, total_accesses * 100 - event_hour) AS peak_hour,
    max(total_accesses) AS peak_value
  FROM hourly GROUP BY event_date, vehicle_type, year
),
gate_counts AS (
  SELECT event_date, vehicle_type, map_from_entries(list((gate, n) ORDER BY gate)) AS accesses_by_gate
  FROM (SELECT event_date, vehicle_type, gate, count(*) AS n FROM silver WHERE is_valid AND gate IS NOT NULL GROUP BY ALL)
  GROUP BY event_date, vehicle_type
),
type_summary AS (
  SELECT vehicle_type, count(*) AS total_accesses,
    count(*) FILTER (WHERE is_valid) AS valid_accesses,
    count(*) FILTER (WHERE NOT is_valid) AS invalid_accesses,
    CAST(((20000 * count(*) FILTER (WHERE is_valid) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(5,2)) AS valid_pct,
    min(event_date) AS first_access, max(event_date) AS last_access,
    count(DISTINCT event_date) AS active_days,
    count(*) FILTER (WHERE has_sticker) AS sticker_accesses,
    count(*) FILTER (WHERE has_logbook) AS logbook_accesses,
    count(*) FILTER (WHERE is_holiday) AS holiday_accesses,
    count(*) FILTER (WHERE is_vacation) AS vacation_accesses,
    count(*) FILTER (WHERE over_capacity) AS over_capacity_events
  FROM silver GROUP BY vehicle_type
)
