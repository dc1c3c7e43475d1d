-- csv_scan: reference result over the layer CTEs of layers.sql.
SELECT * FROM raw_lines
