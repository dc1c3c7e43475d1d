-- layer_reconciliation: reference result over the layer CTEs of layers.sql.
SELECT s.event_date, s.silver_valid, h.hourly_total, d.daily_total,
  coalesce(s.silver_valid = h.hourly_total AND h.hourly_total = d.daily_total, false) AS agrees
FROM (SELECT event_date, count(*) AS silver_valid FROM silver WHERE is_valid GROUP BY event_date) s
LEFT JOIN (SELECT event_date, CAST(sum(total_accesses) AS BIGINT) AS hourly_total FROM hourly GROUP BY event_date) h USING (event_date)
LEFT JOIN (SELECT event_date, CAST(sum(total_accesses) AS BIGINT) AS daily_total FROM daily GROUP BY event_date) d USING (event_date)
