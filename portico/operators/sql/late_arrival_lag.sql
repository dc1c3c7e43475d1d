-- late_arrival_lag: reference result over the layer CTEs of layers.sql.
, lines AS (SELECT event_date, try(make_date(TRY_CAST(substr(split_part(source_file, '_', 3), 1, 4) AS INTEGER), TRY_CAST(substr(split_part(source_file, '_', 3), 5, 2) AS INTEGER), 1)) AS delivered_month FROM typed),
lags AS (SELECT delivered_month, event_date, CASE WHEN date_trunc('month', event_date) < delivered_month THEN date_diff('month', event_date, delivered_month) END AS lag FROM lines),
counted AS (SELECT delivered_month, lag, count(*) AS n FROM lags WHERE lag IS NOT NULL GROUP BY ALL),
maps AS (SELECT delivered_month, map_from_entries(list((lag, n) ORDER BY lag)) AS m FROM counted GROUP BY ALL)
SELECT l.delivered_month, count(*) AS lines, count(*) FILTER (WHERE event_date IS NULL) AS undated_lines, count(lag) AS late_lines,
  coalesce(any_value(m), MAP {}) AS late_by_months, max(lag) AS max_months_late
FROM lags l LEFT JOIN maps ON l.delivered_month = maps.delivered_month GROUP BY l.delivered_month
