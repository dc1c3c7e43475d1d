"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds one Parquet file per table: ``gate_log`` (raw log lines, every field as
text), ``raw_loads`` (legacy JSON bronze), ``task_runs`` (the ETL's execution log) and
``vehicle_types`` (the type catalogue).  Every job reads whole tables and returns a
DataFrame; jobs whose purpose is to store layers write them under the session's shared
folder and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.operators import approx as A
from portico.operators import deliveries as D
from portico.operators import learn as L
from portico.operators import planning as PLAN
from portico.operators import quality as Q
from portico.operators import reports as R
from portico.operators import runs as RUNS
from portico.operators import traffic as V
from portico.operators import gold as G
from portico.operators.conform import conform, storable
from portico.operators.gold import catalog_enrich as enrich_with_catalog
from portico.operators.gold import seed_catalog
from portico.plans import etl
from portico.plans.corrections import count_lines_once
from portico.plans.corrections import shared_extract as write_extract
from portico.plans.layers import Layers, utc_now
from portico.plans.migration import migrate_history
from portico.plans.views import GRADED_HOURS_PER_DAY, publish_views
from portico.schemas import (
    CONFORMED_COLUMNS, GOLD_INPUT_COLUMNS, HOURLY_TABLE_SCHEMA, HOURLY_TABLE_SPEC, RAW_COLUMNS, RAW_SCHEMA, RUN_LOG_SCHEMA,
    SILVER_COLUMNS, TYPE_SUMMARY_COLUMNS,
)
from portico.session import new_warehouse
from portico.sources import legacy, sinks
from portico.sources.sinks import Warehouse, create_table_if_absent
from portico.sources.scan import read_log_csv, read_table, scan_log_table, spread_input


# --------------------------------------------------------------------------- inputs

def raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log lines as text with null-like tokens read as NULL (explicit schema)."""
    path = f"{data_dir.rstrip('/')}/gate_log.parquet"
    return scan_log_table(spread_input(spark.read.schema(RAW_SCHEMA).parquet(path)))


def layers(spark: SparkSession, data_dir: str, keep=(), ids: bool = False, stored_columns=()) -> Layers:
    """Lazy layers over the raw log; stable ids only when ``ids`` (they cost a shuffle)."""
    return Layers(raw_log(spark, data_dir), keep=keep, ids=ids, stored_columns=stored_columns)


# --------------------------------------------------------------------------- scans and rules

def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_log(spark, data_dir)


def vehicle_type_normalize(spark, data_dir):
    return Q.vehicle_type_profile(raw_log(spark, data_dir))


def plate_validate(spark, data_dir):
    return Q.plate_profile(raw_log(spark, data_dir))


def timestamp_parse(spark, data_dir):
    return Q.timestamp_profile(raw_log(spark, data_dir))


def flag_normalize(spark, data_dir):
    return Q.flag_profile(raw_log(spark, data_dir))


def gate_year_parse(spark, data_dir):
    return Q.gate_year_profile(raw_log(spark, data_dir))


def row_lineage(spark, data_dir):
    lay = layers(spark, data_dir, ids=True)
    return lay.records.select("bronze_id", *RAW_COLUMNS)


def duplicate_mark(spark, data_dir):
    return Q.duplicate_mark_groups(layers(spark, data_dir).conformed)


def raw_column_profile(spark, data_dir):
    return Q.raw_column_profile(read_table(spark, data_dir, "gate_log"))


# --------------------------------------------------------------------------- legacy bronze

def silver_conform(spark, data_dir):
    """Legacy JSON payloads conformed into typed, validated records, stored beside a report of their counts."""
    wh = _fresh_warehouse(spark, "legacy")
    etl.legacy_silver_load(spark, read_table(spark, data_dir, "raw_loads"), wh)
    return spark.read.parquet(wh.path(etl.LEGACY_RECORDS)).select(*CONFORMED_COLUMNS)


def malformed_payloads(spark, data_dir):
    """Write unreadable legacy payloads to a bad-payload quarantine and return what it holds."""
    wh = _fresh_warehouse(spark, "bad_payloads")
    sinks.full_refresh(legacy.malformed_payloads(read_table(spark, data_dir, "raw_loads")), wh.path("bad_payloads"))
    return spark.read.parquet(wh.path("bad_payloads"))


def reload_detection(spark, data_dir):
    return legacy.reload_detection(read_table(spark, data_dir, "raw_loads"))


# --------------------------------------------------------------------------- silver and quality

def quarantine_rows(spark, data_dir):
    return layers(spark, data_dir, ids=True).quarantine


def validation_summary(spark, data_dir):
    return Q.validation_summary(layers(spark, data_dir).conformed)


def constraint_check(spark, data_dir):
    """Check the conformed records against a stored bronze table, and gold built from them."""
    wh = _fresh_warehouse(spark, "constraints")
    etl.bronze_ingest(spark, raw_log(spark, data_dir), wh)
    records = conform(layers(spark, data_dir, ids=True).records, marks=False).select("bronze_id", "plate", "event_ts", "photo", *GOLD_INPUT_COLUMNS[:-1])
    records = records.checkpoint()
    silver = storable(records)
    hourly = G.gold_hourly(silver)
    return Q.constraint_check(records, etl.read_bronze(spark, wh), hourly, G.gold_daily(hourly, G.daily_gate_counts(silver)))


def file_load_audit(spark, data_dir):
    return Q.file_load_audit(layers(spark, data_dir, keep=("source_file",)).conformed)


def layer_reconciliation(spark, data_dir):
    lay = layers(spark, data_dir, stored_columns=GOLD_INPUT_COLUMNS)
    return Q.layer_reconciliation(lay.unmarked, lay.hourly, lay.daily)


def year_mismatch_report(spark, data_dir):
    return Q.year_mismatch_report(layers(spark, data_dir).conformed)


# --------------------------------------------------------------------------- gold

def gold_hourly(spark, data_dir):
    """Replace the stored hourly table; returns what it holds."""
    wh = _fresh_warehouse(spark, "hourly")
    sinks.full_refresh(layers(spark, data_dir).hourly, wh.path(etl.HOURLY))
    return spark.read.parquet(wh.path(etl.HOURLY))


def gold_daily(spark, data_dir):
    """Replace the stored daily table; returns what it holds."""
    wh = _fresh_warehouse(spark, "daily")
    sinks.full_refresh(layers(spark, data_dir).daily, wh.path(etl.DAILY))
    return spark.read.parquet(wh.path(etl.DAILY))


def daily_gate_counts(spark, data_dir):
    return layers(spark, data_dir).gate_counts


def gold_type_summary(spark, data_dir):
    """Merge the summary into the stored one, stamping ``updated_at``; returns the stored summary without the stamp."""
    wh = _fresh_warehouse(spark, "types")
    etl.store_type_summary(spark, layers(spark, data_dir).type_summary, wh)
    return spark.read.parquet(wh.path(etl.TYPE_SUMMARY)).select(*TYPE_SUMMARY_COLUMNS)


def gold_band_patterns(spark, data_dir):
    return layers(spark, data_dir).band_patterns


def catalog_enrich(spark, data_dir):
    return enrich_with_catalog(layers(spark, data_dir).type_summary, read_table(spark, data_dir, "vehicle_types"))


# --------------------------------------------------------------------------- reports

def daily_consolidated(spark, data_dir):
    return R.daily_consolidated(layers(spark, data_dir).daily)


def critical_hours(spark, data_dir):
    return R.critical_hours(layers(spark, data_dir).hourly)


def layer_coverage(spark, data_dir):
    lay = layers(spark, data_dir, stored_columns=GOLD_INPUT_COLUMNS)
    return R.layer_coverage(lay.bronze, lay.unmarked, lay.hourly, lay.daily, lay.type_summary)


def layer_counts(spark, data_dir):
    lay = layers(spark, data_dir, stored_columns=GOLD_INPUT_COLUMNS)
    return R.layer_counts(lay.bronze, lay.unmarked, lay.hourly)


def validity_split(spark, data_dir):
    return R.validity_split(layers(spark, data_dir).unmarked)


def error_breakdown(spark, data_dir):
    return R.error_breakdown(layers(spark, data_dir).unmarked)


def duplicate_count(spark, data_dir):
    return R.duplicate_count(layers(spark, data_dir).silver)


def hour_alerts(spark, data_dir):
    return R.hour_alerts(layers(spark, data_dir).hourly)


def peak_hours(spark, data_dir):
    return R.peak_hours(layers(spark, data_dir).hourly)


def type_profile(spark, data_dir):
    return R.type_profile(layers(spark, data_dir).type_summary)


def type_over_capacity(spark, data_dir):
    return R.type_over_capacity(layers(spark, data_dir).type_summary)


def weekday_pattern(spark, data_dir):
    return R.weekday_pattern(layers(spark, data_dir).daily)


def holiday_comparison(spark, data_dir):
    return R.holiday_comparison(layers(spark, data_dir).daily)


def vacation_comparison(spark, data_dir):
    return R.vacation_comparison(layers(spark, data_dir).daily)


def annual_trend(spark, data_dir):
    return R.annual_trend(layers(spark, data_dir).daily)


def permit_validity(spark, data_dir):
    return R.permit_validity(layers(spark, data_dir).unmarked)


def gate_distribution(spark, data_dir):
    return R.gate_distribution(layers(spark, data_dir).unmarked)


def top_plates(spark, data_dir):
    return R.top_plates(layers(spark, data_dir).unmarked)


def anomalies(spark, data_dir):
    return R.anomalies(layers(spark, data_dir).silver)


def off_hours_access(spark, data_dir):
    return R.off_hours_access(layers(spark, data_dir).unmarked)


def run_success_rate(spark, data_dir):
    return RUNS.run_success_rate(read_table(spark, data_dir, "task_runs"))


def task_failure_summary(spark, data_dir):
    return RUNS.task_failure_summary(read_table(spark, data_dir, "task_runs"))


def daily_digest(spark, data_dir):
    return R.daily_digest(R.daily_consolidated(layers(spark, data_dir).daily))


def recent_critical_hours(spark, data_dir):
    return R.recent_critical_hours(R.critical_hours(layers(spark, data_dir).hourly))


def executive_daily(spark, data_dir):
    return R.executive_daily(layers(spark, data_dir).daily)


def problem_types(spark, data_dir):
    return R.problem_types(layers(spark, data_dir).type_summary)


def critical_hour_ranking(spark, data_dir):
    return R.critical_hour_ranking(layers(spark, data_dir).hourly)


def expansion_need(spark, data_dir):
    return R.expansion_need(layers(spark, data_dir).daily)


def validity_rate(spark, data_dir):
    return R.validity_rate(layers(spark, data_dir).unmarked)


def top_hours_status(spark, data_dir):
    return R.top_hours_status(layers(spark, data_dir).hourly)


def top_exceeded_hours(spark, data_dir):
    return R.top_exceeded_hours(layers(spark, data_dir).hourly)


def hour_band_profile(spark, data_dir):
    return R.hour_band_profile(layers(spark, data_dir).unmarked)


def type_overview(spark, data_dir):
    return R.type_overview(layers(spark, data_dir).type_summary)


def hourly_listing(spark, data_dir):
    return R.hourly_listing(layers(spark, data_dir).hourly)


def daily_listing(spark, data_dir):
    return R.daily_listing(layers(spark, data_dir).daily)


def gate_hour_balance(spark, data_dir):
    return V.gate_hour_balance(layers(spark, data_dir).unmarked)


def net_daily_entries(spark, data_dir):
    return V.net_daily_entries(layers(spark, data_dir).unmarked)


def calendar_consensus(spark, data_dir):
    return V.calendar_consensus(layers(spark, data_dir).unmarked)


def monthly_plate_retention(spark, data_dir):
    return V.monthly_plate_retention(layers(spark, data_dir).unmarked)


def demand_series(spark, data_dir):
    return PLAN.demand_series(layers(spark, data_dir).unmarked)


def usage_cube(spark, data_dir):
    columns = ("is_valid", "event_year", "event_date", "vehicle_type", "time_band", "plate", "over_capacity")
    return PLAN.usage_cube(layers(spark, data_dir, stored_columns=columns).unmarked)


def vehicle_register(spark, data_dir):
    return PLAN.vehicle_register(layers(spark, data_dir).unmarked)


def peak_occupancy(spark, data_dir):
    return PLAN.peak_occupancy(layers(spark, data_dir, stored_columns=("is_valid", "plate", "event_date", "event_ts")).unmarked)


def insight_report(spark, data_dir):
    columns = ("is_valid", "event_year", "event_date", "event_hour", "vehicle_type", "plate", "has_sticker", "is_holiday", "is_vacation")
    return PLAN.insight_report(layers(spark, data_dir, stored_columns=columns).unmarked)


def delivery_gaps(spark, data_dir):
    return PLAN.delivery_gaps(raw_log(spark, data_dir), read_table(spark, data_dir, "file_deliveries"))


def late_arrival_lag(spark, data_dir):
    return D.late_arrival_lag(raw_log(spark, data_dir))


def resend_overlap(spark, data_dir):
    return D.resend_overlap(raw_log(spark, data_dir), read_table(spark, data_dir, "file_deliveries"))


def reporting_views(spark, data_dir):
    """Publish the reporting views and count each day's over-capacity hours by grade from them."""
    lay = layers(spark, data_dir, stored_columns=GOLD_INPUT_COLUMNS)
    publish_views(lay.hourly, lay.daily)
    return spark.sql(GRADED_HOURS_PER_DAY)


# --------------------------------------------------------------------------- stored layers

def _fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(new_warehouse(spark, label))


def bronze_ingest(spark, data_dir):
    """Append every raw line to a fresh bronze table; returns the stored bronze rows."""
    wh = _fresh_warehouse(spark, "bronze")
    etl.bronze_ingest(spark, raw_log(spark, data_dir), wh)
    return etl.read_bronze(spark, wh)


def silver_load(spark, data_dir):
    """Store bronze, then rebuild silver (partitioned by event year) and quarantine from it."""
    wh = _fresh_warehouse(spark, "silver")
    etl.bronze_ingest(spark, raw_log(spark, data_dir), wh)
    etl.silver_load(spark, wh)
    return spark.read.parquet(wh.path(etl.SILVER)).select(*SILVER_COLUMNS)


def gold_refresh(spark, data_dir):
    """Load bronze and silver, then empty and rebuild gold; returns each table's row count."""
    wh = _fresh_warehouse(spark, "gold")
    etl.bronze_ingest(spark, raw_log(spark, data_dir), wh)
    etl.silver_load(spark, wh)
    return etl.gold_refresh_counts(spark, etl.gold_refresh(spark, wh))


def etl_daily_run(spark, data_dir):
    """The whole daily run into empty layers; returns its run-log rows."""
    wh = _fresh_warehouse(spark, "daily")
    return etl.etl_daily_run(spark, raw_log(spark, data_dir), wh)


def csv_daily_run(spark, folder):
    """The whole daily run over a folder of delivered CSV files; returns the silver table it stored."""
    wh = _fresh_warehouse(spark, "daily-csv")
    etl.etl_daily_run(spark, read_log_csv(spark, folder), wh)
    return spark.read.parquet(wh.path(etl.SILVER)).select(*SILVER_COLUMNS)


def execution_log(spark, data_dir):
    """Append a daily run's stages to the stored log of earlier runs; returns the whole log."""
    wh = _fresh_warehouse(spark, "runs")
    earlier = read_table(spark, data_dir, "task_runs")
    earlier = earlier.select(*[(F.col(f.name) if f.name in earlier.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in RUN_LOG_SCHEMA])
    earlier.write.parquet(wh.path(etl.RUN_LOG))
    etl.etl_daily_run(spark, raw_log(spark, data_dir), wh)
    return spark.read.parquet(wh.path(etl.RUN_LOG)).select(
        "id", "dag_id", "task_id", "execution_date", "task_start_time", "task_end_time", "task_duration_seconds", "status",
        "error_message", "records_processed", "records_inserted", "records_failed", "created_at",
    )


def legacy_migration(spark, data_dir):
    """One hourly table over the delivered log and the legacy history that it lacks."""
    wh = _fresh_warehouse(spark, "migration")
    silver = layers(spark, data_dir, stored_columns=("plate", "event_ts", *GOLD_INPUT_COLUMNS)).unmarked
    return migrate_history(read_table(spark, data_dir, "raw_loads"), silver, wh)


def resend_correction(spark, data_dir):
    """Load all layers, count every delivered line once, and return the hourly table rebuilt from that."""
    wh = _fresh_warehouse(spark, "resent")
    etl.bronze_ingest(spark, raw_log(spark, data_dir), wh)
    count_lines_once(spark, read_table(spark, data_dir, "file_deliveries"), wh)
    return spark.read.parquet(wh.path(etl.HOURLY))


def shared_extract(spark, data_dir, key):
    """Write the extract for other departments apart from the layers; returns what was written."""
    wh = _fresh_warehouse(spark, "extract")
    sinks.full_refresh(write_extract(layers(spark, data_dir).unmarked, key), wh.path("entries"))
    return spark.read.parquet(wh.path("entries"))


def catalog_seed(spark, data_dir):
    """Seed the stored catalogue with the standard codes; returns the catalogue afterwards."""
    wh = _fresh_warehouse(spark, "catalog")
    return seed_catalog(spark, read_table(spark, data_dir, "vehicle_types"), wh.path("vehicle_types"))


def table_shape(spark, data_dir):
    """Shape the hourly roll-up to the declared hourly table and store it, creating it if absent."""
    wh = _fresh_warehouse(spark, "shaped")
    name = f"gold_hourly_{abs(hash(wh.root)) % 10**8}"
    create_table_if_absent(spark, name, wh.path("gold_hourly"), HOURLY_TABLE_SCHEMA)
    shaped = sinks.table_shape(layers(spark, data_dir).hourly, HOURLY_TABLE_SPEC, run_ts=utc_now())
    shaped.write.mode("append").parquet(wh.path("gold_hourly"))
    return spark.read.parquet(wh.path("gold_hourly"))


# --------------------------------------------------------------------------- sketches and models

def approx_distinct_plates_daily(spark, data_dir):
    return A.approx_distinct_plates_daily(layers(spark, data_dir).unmarked)


def approx_critical_hours(spark, data_dir):
    return A.approx_critical_hours(layers(spark, data_dir).hourly)


def approx_top_plates(spark, data_dir):
    return A.approx_top_plates(layers(spark, data_dir).unmarked)


def overcapacity_classifier(spark, data_dir):
    return L.overcapacity_classifier(layers(spark, data_dir).unmarked)


def hourly_demand_forecast(spark, data_dir):
    return L.hourly_demand_forecast(sinks.stored(layers(spark, data_dir).hourly, "hourly"))


def bronze_load_check(spark, data_dir):
    """Load bronze once and check its row count against the raw line count."""
    wh = _fresh_warehouse(spark, "check")
    etl.bronze_ingest(spark, raw_log(spark, data_dir), wh)
    expected = read_table(spark, data_dir, "gate_log").agg(F.count(F.lit(1))).scalar()
    return R.bronze_load_check(etl.read_bronze(spark, wh), expected)
