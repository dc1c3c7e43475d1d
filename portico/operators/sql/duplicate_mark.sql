-- duplicate_mark: reference result over the layer CTEs of layers.sql.
SELECT plate, event_ts, count(*) AS rows FROM conformed GROUP BY plate, event_ts HAVING count(*) > 1
