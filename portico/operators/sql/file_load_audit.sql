-- file_load_audit: reference result over the layer CTEs of layers.sql.
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE NOT _refused) AS silver_rows, count(*) FILTER (WHERE _refused) AS quarantined,
  count(*) FILTER (WHERE NOT _refused AND is_valid) AS valid, count(*) FILTER (WHERE NOT _refused AND NOT is_valid) AS invalid,
  count(*) FILTER (WHERE duplicate_marker = 'DUPLICADO') AS duplicates,
  count(*) FILTER (WHERE event_date < try(make_date(CAST(substr(split_part(source_file, '_', 3), 1, 4) AS INTEGER), CAST(substr(split_part(source_file, '_', 3), 5, 2) AS INTEGER), 1))) AS late_rows
FROM conformed GROUP BY source_file
