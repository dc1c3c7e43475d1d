"""Reports over the ETL's own execution log (one row per attempt of a task in a run)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portico.functions.numeric import hundredths, mean, pct


def task_failure_summary(runs: DataFrame) -> DataFrame:
    """Per (workflow, task): attempts, outcomes, runs, retried runs and durations.

    Retried runs come from a per-(task, run) count folded into the same grouped result, so
    no attempt list is ever gathered in one place.
    """
    keys = ["dag_id", "task_id"]
    per_run = (
        runs.filter(F.col("execution_date").isNotNull())
        .groupBy(*keys, "execution_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("runs"), F.count_if(F.col("n") > 1).cast("long").alias("retried_runs"))
    )
    base = runs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "SUCCESS").cast("long").alias("successes"),
        F.count_if(F.col("status") == "FAILED").cast("long").alias("failures"),
        F.count_if(F.col("status") == "SKIPPED").cast("long").alias("skipped"),
        F.sum(F.col("task_duration_seconds")).alias("_sum"),
        F.count("task_duration_seconds").alias("_n"),
        F.max("task_duration_seconds").alias("max_duration_seconds"),
    )
    joined = base.join(
        per_run.withColumnsRenamed({"dag_id": "_d", "task_id": "_t"}),
        base["dag_id"].eqNullSafe(F.col("_d")) & base["task_id"].eqNullSafe(F.col("_t")),
        "left",
    )
    # Mean of non-negative decimal(10,2) durations, exact in hundredths, rounded half up.
    avg = mean(hundredths("_sum"), F.col("_n") * 100)
    return joined.select(
        *keys, "attempts", "successes", "failures", "skipped",
        F.coalesce("runs", F.lit(0)).cast("long").alias("runs"),
        F.coalesce("retried_runs", F.lit(0)).cast("long").alias("retried_runs"),
        avg.alias("avg_duration_seconds"),
        F.col("max_duration_seconds").cast("decimal(10,2)").alias("max_duration_seconds"),
    )


def run_success_rate(runs: DataFrame, n: int = 20) -> DataFrame:
    """Latest task attempts with the share of processed records that were inserted."""
    rate = F.when(F.col("records_processed") > 0, pct("records_inserted", "records_processed", precision=10))
    return (
        runs.orderBy(F.col("execution_date").desc_nulls_first(), "id")
        .limit(n)
        .select(
            "dag_id", "task_id", "execution_date", "task_duration_seconds", "status",
            "records_processed", "records_inserted", rate.alias("success_pct"),
        )
    )
