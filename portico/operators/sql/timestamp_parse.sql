-- timestamp_parse: reference result over the layer CTEs of layers.sql.
SELECT _raw_fecha AS fecha, _raw_hora AS hora, any_value(event_date) AS event_date, any_value(event_hour) AS event_hour, any_value(event_ts) AS event_ts,
  any_value(CASE WHEN _ts_missing THEN 'fecha_o_hora_vacia' WHEN event_ts IS NULL THEN 'timestamp_parsing_error' END) AS ts_error, count(*) AS rows
FROM fields GROUP BY _raw_fecha, _raw_hora
