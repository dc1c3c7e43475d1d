-- task_failure_summary: reference result; standalone.
SELECT dag_id, task_id, count(*) AS attempts, count(*) FILTER (WHERE status = 'SUCCESS') AS successes,
  count(*) FILTER (WHERE status = 'FAILED') AS failures, count(*) FILTER (WHERE status = 'SKIPPED') AS skipped,
  count(DISTINCT execution_date) AS runs,
  (SELECT count(*) FROM (SELECT 1 FROM task_runs r2 WHERE r2.dag_id IS NOT DISTINCT FROM r.dag_id AND r2.task_id IS NOT DISTINCT FROM r.task_id AND r2.execution_date IS NOT NULL GROUP BY execution_date HAVING count(*) > 1)) AS retried_runs,
  CASE WHEN count(task_duration_seconds) > 0 THEN CAST(((200 * (sum(CAST(task_duration_seconds * 100 AS BIGINT))) + (count(task_duration_seconds) * 100)) // (2 * (count(task_duration_seconds) * 100))) / 100.0 AS DECIMAL(10,2)) END AS avg_duration_seconds,
  max(task_duration_seconds) AS max_duration_seconds
FROM task_runs r GROUP BY dag_id, task_id
