-- daily_gate_counts: reference result over the layer CTEs of layers.sql.
SELECT event_date, vehicle_type, accesses_by_gate FROM gate_counts
