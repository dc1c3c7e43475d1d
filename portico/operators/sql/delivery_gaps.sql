-- delivery_gaps: reference result over the layer CTEs of layers.sql.
, files AS (SELECT source_file, split_part(source_file, '_', 2) AS terminal, try(make_date(TRY_CAST(substr(split_part(source_file, '_', 3), 1, 4) AS INTEGER), TRY_CAST(substr(split_part(source_file, '_', 3), 5, 2) AS INTEGER), 1)) AS month
  FROM (SELECT source_file FROM gate_log UNION SELECT source_file FROM file_deliveries)),
named AS (SELECT * FROM files WHERE terminal <> '' AND month IS NOT NULL),
grid AS (SELECT terminal, m.month::DATE AS month FROM (SELECT DISTINCT terminal FROM named), (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM named) m),
sent AS (SELECT terminal, month, count(*) AS n, min(delivered_at) AS first FROM file_deliveries JOIN named USING (source_file) GROUP BY ALL),
lines AS (SELECT terminal, month, count(*) AS n FROM typed JOIN named USING (source_file) GROUP BY ALL),
days AS (SELECT terminal, date_trunc('month', event_date)::DATE AS month, count(DISTINCT event_date) AS n FROM typed JOIN named USING (source_file) WHERE event_date IS NOT NULL GROUP BY ALL)
SELECT g.terminal, g.month, coalesce(s.n, 0) AS deliveries, s.first AS first_delivered_at, coalesce(l.n, 0) AS lines, day(last_day(g.month)) - coalesce(d.n, 0) AS silent_days
FROM grid g LEFT JOIN sent s ON s.terminal = g.terminal AND s.month = g.month LEFT JOIN lines l ON l.terminal = g.terminal AND l.month = g.month
LEFT JOIN days d ON d.terminal = g.terminal AND d.month = g.month
