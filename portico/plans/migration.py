"""Bringing the legacy bronze history and the delivered log into one hourly table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portico.operators import conform as C
from portico.operators.gold import gold_hourly
from portico.sources import legacy
from portico.sources.sinks import Warehouse, full_refresh

RECORDS, MALFORMED, REPORT = "legacy_records", "legacy_malformed", "legacy_report"
KEPT, RELOADED, REFUSED, DELIVERED = "kept", "reloaded", "refused", "already_delivered"


def classified_history(loads: DataFrame, silver: DataFrame) -> DataFrame:
    """Readable legacy records, conformed, with ``outcome``: kept, or why they are left out.

    A record is left out when it repeats a load of another file, when silver cannot store
    it, or when silver holds its plate and timestamp; the first reason that applies is given.
    Its year is the one its load row states.
    """
    fields = legacy.unpack_payloads(loads.withColumnRenamed("year", "stated_year"), keep=("stated_year",))
    records = C.conform(fields, keep=("stated_year",), marks=False).withColumn("year", F.col("stated_year")).drop("stated_year")
    reloads = legacy.reload_detection(loads).select(F.col("id").alias("bronze_id"), F.lit(True).alias("_reloaded"))
    held = silver.groupBy(*C.DUPLICATE_KEYS).agg(F.lit(True).alias("_held"))
    records = C.with_reject_reasons(records).join(reloads, "bronze_id", "left").join(held, list(C.DUPLICATE_KEYS), "left")
    outcome = (F.when(F.col("_reloaded"), RELOADED).when(F.col("reject_reasons").isNotNull(), REFUSED)
               .when(F.col("_held"), DELIVERED).otherwise(KEPT))
    return records.withColumn("outcome", outcome).drop("_reloaded", "_held")


def migrate_history(loads: DataFrame, silver: DataFrame, wh: Warehouse) -> DataFrame:
    """Hourly counts over silver and the legacy records that it lacks.

    Stores the legacy records by outcome (refused ones with their reasons), the payloads
    that cannot be read, and a report with the number of records of each outcome.
    """
    spark = loads.sparkSession
    full_refresh(legacy.malformed_payloads(loads), wh.path(MALFORMED))
    full_refresh(classified_history(loads, silver), wh.path(RECORDS), partition_by=["outcome"])
    history = spark.read.parquet(wh.path(RECORDS))
    full_refresh(history.groupBy("outcome").agg(F.count(F.lit(1)).alias("records")), wh.path(REPORT))
    kept = history.filter(F.col("outcome") == KEPT).withColumn("event_year", F.year("event_date"))
    return gold_hourly(silver.unionByName(kept.select(*silver.columns)))
