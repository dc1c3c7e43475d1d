-- duplicate_count: reference result over the layer CTEs of layers.sql.
SELECT count(*) FILTER (WHERE duplicate_marker = 'DUPLICADO') AS total_duplicates FROM silver
