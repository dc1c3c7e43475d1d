-- run_success_rate: reference result; standalone.
SELECT dag_id, task_id, execution_date, task_duration_seconds, status, records_processed, records_inserted,
  CASE WHEN records_processed > 0 THEN CAST(((20000 * (records_inserted) + (records_processed)) // (2 * (records_processed))) / 100.0 AS DECIMAL(10,2)) END AS success_pct
FROM task_runs ORDER BY execution_date DESC NULLS FIRST, id LIMIT 20
