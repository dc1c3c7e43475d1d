-- gate_hour_balance: reference result over the layer CTEs of layers.sql.
SELECT event_date, event_hour, gate_1, gate_2, n - gate_1 - gate_2 AS other_gate,
  CASE WHEN gate_1 + gate_2 > 0 THEN CAST(((20000 * greatest(gate_1, gate_2) + gate_1 + gate_2) // (2 * (gate_1 + gate_2))) / 100.0 AS DECIMAL(5,2)) END AS busier_gate_pct
FROM (SELECT event_date, event_hour, count(*) FILTER (WHERE gate = 1) AS gate_1, count(*) FILTER (WHERE gate = 2) AS gate_2, count(*) AS n
  FROM silver WHERE is_valid GROUP BY ALL)
