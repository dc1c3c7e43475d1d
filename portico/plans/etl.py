"""The daily ETL as one Spark application: raw log -> bronze -> silver (+ quarantine) -> gold.

Every stage reads what the previous stage stored, so each write cuts the plan's lineage
and a lost executor only recomputes from the last stored layer.  Runs are idempotent:
bronze ids are stable content hashes and bronze only receives ids it lacks; silver,
quarantine and gold are rebuilt from bronze.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portico.operators import conform as C
from portico.operators import gold as G
from portico.operators import reports as R
from portico.plans.layers import utc_now
from portico.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, RUN_LOG_SCHEMA
from portico.sources import legacy
from portico.sources.bronze import STRIPPED, bronze_rows, new_bronze_rows
from portico.functions.cleanse import iso_date, time_hour
from portico.functions.text import strip
from portico.sources.sinks import (
    Warehouse, full_refresh, replace_partitions, side_by_side, staged, touched_values, upsert_table, write_counted,
)

BRONZE, SILVER, QUARANTINE, SILVER_LOADS = "bronze", "silver", "quarantine", "silver_loads"
HOURLY, DAILY, TYPE_SUMMARY, BANDS, RUN_LOG = "gold_hourly", "gold_daily", "gold_type_summary", "gold_band_patterns", "run_log"
# Parts per event year, from which figures over all years are merged.
TYPE_PARTS, HOUR_TOTALS = "gold_type_parts", "gold_hour_totals"
GOLD_TABLES = (HOURLY, DAILY, TYPE_SUMMARY, BANDS)
# Bronze is stored partitioned by the year of the entry's timestamp, so an incremental
# refresh reads only the years it recomputes.  Records without a timestamp share the NULL
# partition: copies of a record, which have equal timestamps, are always stored together.
BRONZE_PARTITION = "load_year"
BRONZE_FILES = T.StructType([*BRONZE_SCHEMA, T.StructField(BRONZE_PARTITION, T.IntegerType())])
EVENT_YEAR = "event_year"


def load_year() -> Column:
    """The bronze partition of a raw line: the year of its date, if its time can be read too."""
    return load_year_of(strip("fecha"), strip("hora"))


def load_year_of(date_text: Column, time_text: Column) -> Column:
    """:func:`load_year` of texts that are stripped already."""
    return F.when(time_hour(time_text).isNotNull(), F.year(iso_date(date_text))).alias(BRONZE_PARTITION)


def in_partitions(col: Column, values: list) -> Column:
    """Whether ``col`` is one of ``values``, NULL matching NULL."""
    found = col.isin(*[v for v in values if v is not None])
    return found | col.isNull() if None in values else found


def touched_years(raw: DataFrame) -> list:
    """Bronze partitions that raw lines fall in, from one cheap pass over their dates."""
    return touched_values(raw.select(load_year()), BRONZE_PARTITION)


def new_lines(spark: SparkSession, raw: DataFrame, wh: Warehouse, loaded_at: datetime | None = None, years: list | None = None) -> DataFrame:
    """Bronze rows, with their partition, of the raw lines that bronze lacks.

    Only the partitions that the lines fall in (``years``, looked up if not given) are compared.
    """
    rows = bronze_rows(raw, loaded_at or utc_now(), extra=[load_year_of(*map(F.col, STRIPPED))])
    if not wh.exists(spark, BRONZE):
        return rows
    years = touched_years(raw) if years is None else years
    return new_bronze_rows(rows, stored_lines(spark, wh, years))


def stored_lines(spark: SparkSession, wh: Warehouse, years: list | None = None) -> DataFrame:
    """Stored bronze with its partition column, of the given partitions or all."""
    stored = spark.read.schema(BRONZE_FILES).parquet(wh.path(BRONZE))
    return stored if years is None else stored.filter(in_partitions(F.col(BRONZE_PARTITION), years))


def bronze_ingest(spark: SparkSession, raw: DataFrame, wh: Warehouse, loaded_at: datetime | None = None) -> int:
    """Append the raw lines that bronze lacks; returns rows appended."""
    return write_counted(new_lines(spark, raw, wh, loaded_at), wh.path(BRONZE), "append", [BRONZE_PARTITION])


def read_bronze(spark: SparkSession, wh: Warehouse) -> DataFrame | None:
    df = wh.read(spark, BRONZE)
    return None if df is None else df.select(*BRONZE_COLUMNS)


def conform_bronze(bronze: DataFrame, keep=()) -> DataFrame:
    """Conformed records of stored bronze rows: fields come back from the JSON payload."""
    fields = legacy.unpack_payloads(bronze, id_col="bronze_id", keep=keep)
    return C.conform(fields, keep=keep)


@dataclass
class SilverResult:
    status: str
    processed: int = 0
    inserted: int = 0
    failed: int = 0


def silver_load(spark: SparkSession, wh: Warehouse, years: list | None = None) -> SilverResult:
    """Build silver (partitioned by event year) and quarantine (by bronze year) from stored bronze.

    Given ``years``, only those partitions of bronze are read and only theirs replaced.
    Counts cover what was built.  Empty bronze reports NO_DATA.
    """
    started = utc_now()
    if not wh.exists(spark, BRONZE) or stored_lines(spark, wh).isEmpty():
        return SilverResult("NO_DATA")
    with conformed_lines(stored_lines(spark, wh, years)) as fields:
        side_by_side(spark, silver_writes(fields, wh, years))
    note_conformed(spark, wh, started)
    inserted, failed = (_stored_count(spark, wh, name, column, years) for name, column in ((SILVER, EVENT_YEAR), (QUARANTINE, BRONZE_PARTITION)))
    return SilverResult("SUCCESS", inserted + failed, inserted, failed)


def conformed_lines(bronze: DataFrame) -> AbstractContextManager[DataFrame]:
    """Conformed records of stored bronze lines, staged once, without duplicate marks."""
    keep = (BRONZE_PARTITION,)
    return staged(C.conform_fields(legacy.unpack_payloads(bronze, id_col="bronze_id", keep=keep), keep=keep), "conformed")


def silver_writes(fields: DataFrame, wh: Warehouse, years: list | None) -> dict[str, Callable[[], object]]:
    """The write of silver and quarantine from staged records; repeated keys are found once for both.

    Copies have equal timestamps, hence one bronze year, so marks need no other years.  A
    stored record's event year equals its bronze year.
    """
    def write(name: str, column: str, rows: DataFrame) -> None:
        if years is None:
            full_refresh(rows, wh.path(name), [column])
        else:
            replace_partitions(rows, wh.path(name), [column])

    def write_both() -> None:
        with staged(C.duplicate_groups(fields.select(*C.DUPLICATE_KEYS)), "repeated-keys") as groups:
            marked = C.mark_duplicates(fields, groups=groups)
            side_by_side(fields.sparkSession, {
                SILVER: lambda: write(SILVER, EVENT_YEAR, C.silver_rows(marked)),
                QUARANTINE: lambda: write(QUARANTINE, BRONZE_PARTITION, C.quarantine_rows(marked, keep=(BRONZE_PARTITION,))),
            })

    return {SILVER: write_both}


def _stored_count(spark: SparkSession, wh: Warehouse, name: str, column: str, years: list | None) -> int:
    stored = wh.read(spark, name)
    if stored is None:
        return 0
    return (stored if years is None else stored.filter(in_partitions(F.col(column), years))).count()


LOADS = "loaded_until timestamp_ntz"


def note_conformed(spark: SparkSession, wh: Warehouse, until: datetime) -> None:
    """Note that silver covers all lines loaded into bronze until then."""
    spark.range(1).select(F.lit(until).cast("timestamp_ntz").alias("loaded_until")).write.mode("append").parquet(wh.path(SILVER_LOADS))


def pending_years(spark: SparkSession, wh: Warehouse) -> list | None:
    """Bronze years with lines that silver lacks; None while silver has never been built.

    They come from the loads since the last one that silver covers, so a run that stopped
    between the two layers is caught up by the next.
    """
    if not wh.exists(spark, SILVER_LOADS):
        return None
    until = spark.read.schema(LOADS).parquet(wh.path(SILVER_LOADS)).agg(F.max("loaded_until")).first()[0]
    return touched_values(stored_lines(spark, wh).filter(F.col("loaded_at") > F.lit(until).cast("timestamp_ntz")), BRONZE_PARTITION)


@dataclass
class ConformReport:
    status: str
    processed: int = 0
    inserted: int = 0
    failed: int = 0
    malformed: int = 0


LEGACY_RECORDS, LEGACY_REPORTS = "legacy_records", "legacy_reports"


def legacy_silver_load(spark: SparkSession, loads: DataFrame, wh: Warehouse, limit: int | None = None) -> ConformReport:
    """Conform legacy bronze, store the records with the reasons silver would refuse them, and report counts.

    With ``limit`` only the first rows in id order are taken, for a trial run; 0 or None
    means all.  Payloads that are not one JSON object are skipped and counted as malformed.
    The report, NO_DATA for an empty input, is returned and appended to its table.
    """
    if limit:
        loads = loads.orderBy("id").limit(limit)
    processed = loads.count()
    records = C.with_reject_reasons(C.conform(legacy.unpack_payloads(loads)))
    stored = full_refresh(records, wh.path(LEGACY_RECORDS))
    inserted = wh.read(spark, LEGACY_RECORDS).filter(F.col("reject_reasons").isNull()).count()
    report = ConformReport("SUCCESS", processed, inserted, stored - inserted, processed - stored) if processed else ConformReport("NO_DATA")
    spark.createDataFrame([report]).write.mode("append").parquet(wh.path(LEGACY_REPORTS))
    return report


@dataclass
class GoldResult:
    row_counts: dict = field(default_factory=dict)
    hourly_key_clashes: int = 0
    daily_key_clashes: int = 0


def gold_key_clashes(hourly: DataFrame, daily: DataFrame) -> tuple[int, int]:
    """(hourly, daily) keys held twice once the stated year is ignored, as a stated year can cause."""
    h = hourly.groupBy("event_date", "event_hour", "vehicle_type").count().filter("count > 1").count()
    d = daily.groupBy("event_date", "vehicle_type").count().filter("count > 1").count()
    return h, d


def store_type_summary(spark: SparkSession, summary: DataFrame, wh: Warehouse) -> int:
    """Merge a type summary into the stored one by vehicle type, stamping ``updated_at``; returns its rows."""
    return upsert_table(spark, summary, wh.path(TYPE_SUMMARY), ["vehicle_type"], utc_now())


def gold_refresh(spark: SparkSession, wh: Warehouse) -> GoldResult:
    """Empty every gold table and rebuild all from stored silver.

    The hourly table and the type summary are written side by side, then the daily table
    and the band patterns, both from the stored hourly one.
    """
    silver = wh.read(spark, SILVER)

    def empty(name: str) -> int:
        return full_refresh(spark.createDataFrame([], wh.read(spark, name).schema), wh.path(name))

    side_by_side(spark, {name: lambda name=name: empty(name) for name in GOLD_TABLES if wh.exists(spark, name)})
    counts = side_by_side(spark, {
        HOURLY: lambda: full_refresh(G.gold_hourly(silver), wh.path(HOURLY)),
        TYPE_SUMMARY: lambda: store_type_summary(spark, G.gold_type_summary(silver), wh),
    })
    hourly = wh.read(spark, HOURLY)
    counts |= side_by_side(spark, {
        DAILY: lambda: full_refresh(G.gold_daily(hourly, G.daily_gate_counts(silver)), wh.path(DAILY)),
        BANDS: lambda: full_refresh(G.gold_band_patterns(hourly), wh.path(BANDS)),
    })
    h, d = gold_key_clashes(hourly, wh.read(spark, DAILY))
    return GoldResult({name: counts[name] for name in (HOURLY, DAILY, TYPE_SUMMARY)}, h, d)


def gold_refresh_counts(spark: SparkSession, result: GoldResult) -> DataFrame:
    """The refresh's row counts as (table_name, row_count)."""
    return spark.createDataFrame(
        [(k, int(v)) for k, v in result.row_counts.items()], "table_name string, row_count bigint"
    )


STAGES = ("extract_to_bronze", "transform_to_silver", "load_to_gold", "validate_data")


class GoldKeyClash(RuntimeError):
    """Two gold rows share a key once the stated year is ignored."""


def etl_daily_run(spark: SparkSession, raw: DataFrame, wh: Warehouse, run_id: str = "daily_etl") -> DataFrame:
    """Run every stage in order, log one row per stage, stop at the first failure.

    Later stages after a failure are SKIPPED; empty input skips transform and later.
    The run-log rows are appended to the warehouse's run_log table, which the reports over
    task runs can read, and returned.  The last stage logs the layers' row counts and the
    validity rate in ``details``.
    """
    run_ts = utc_now()
    log = []
    first_id = time.time_ns()
    state = {"failed": False, "no_data": False}

    def stage(name, fn):
        start = utc_now()
        t0 = time.monotonic()
        if state["failed"] or state["no_data"]:
            log.append((first_id + len(log), run_id, name, run_ts, "SKIPPED", start, start, Decimal("0.00"), None, None, None, None, None, start))
            return None
        try:
            status, counts, *details = fn()
            err = None
        except Exception as exc:
            status, counts, details, err = "FAILED", (None, None, None), [], f"{type(exc).__name__}: {exc}"
        if status == "FAILED":
            state["failed"] = True
        if status == "SKIPPED":
            state["no_data"] = True
        end = utc_now()
        dur = Decimal(f"{time.monotonic() - t0:.2f}")
        log.append((first_id + len(log), run_id, name, run_ts, status, start, end, dur, err, *counts, details[0] if details else None, end))
        return status

    def extract():
        # The first load appends every line, so only later ones read the input again to count it.
        first = not wh.exists(spark, BRONZE)
        appended = bronze_ingest(spark, raw, wh, run_ts)
        return "SUCCESS", (appended if first else raw.count(), appended, 0)

    def transform():
        res = silver_load(spark, wh, pending_years(spark, wh))
        if res.status == "NO_DATA":
            return "SKIPPED", (0, 0, 0)
        return "SUCCESS", (res.processed, res.inserted, res.failed)

    def load_gold():
        res = gold_refresh(spark, wh)
        silver_rows = wh.read(spark, SILVER).count()
        if res.hourly_key_clashes or res.daily_key_clashes:
            raise GoldKeyClash(
                f"{res.hourly_key_clashes} hourly and {res.daily_key_clashes} daily keys repeat "
                "under different stated years"
            )
        return "SUCCESS", (silver_rows, sum(res.row_counts.values()), 0)

    def validate():
        counts = {r["layer"]: r["total"] for r in R.layer_counts(
            read_bronze(spark, wh), wh.read(spark, SILVER), wh.read(spark, HOURLY)
        ).collect()}
        rate = R.validity_rate(wh.read(spark, SILVER)).first()
        processed = counts.get("plata", 0)
        details = json.dumps({"layer_counts": counts, "validity_rate": rate.asDict()}, default=str)
        return "SUCCESS", (processed, int(rate["valid"] or 0), processed - int(rate["valid"] or 0)), details

    for name, fn in zip(STAGES, (extract, transform, load_gold, validate)):
        stage(name, fn)
    rows = spark.createDataFrame(log, RUN_LOG_SCHEMA)
    rows.write.mode("append").parquet(wh.path(RUN_LOG))
    return rows.select(
        F.col("task_id").alias("stage"), "status", F.col("task_start_time").alias("started_at"),
        F.col("task_end_time").alias("ended_at"), F.col("task_duration_seconds").alias("duration_seconds"),
        "error_message", "records_processed", "records_inserted", "records_failed",
    )
