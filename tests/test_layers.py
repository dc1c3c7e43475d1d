"""Layer invariants, stable ids, reruns, the daily run and incremental refreshes."""

import json
import os

import pytest
from pyspark.sql import functions as F

from portico import jobs
from portico.operators.reports import critical_hours
from portico.operators.runs import run_success_rate
from portico.plans import etl
from portico.schemas import RAW_COLUMNS
from portico.sources.bronze import row_lineage
from portico.sources.sinks import Warehouse, side_by_side


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_ids_unique_and_stable_across_partitioning(spark, small_dir):
    raw = jobs.raw_log(spark, small_dir)
    # Repeat every line three times, as a re-sent file would, to exercise copy numbering.
    copies = raw.unionByName(raw).unionByName(raw)
    a = row_lineage(copies, copies_at_once=2)
    b = row_lineage(copies.repartition(7).sortWithinPartitions(F.rand(3)).repartition(3), copies_at_once=2)
    ids_a = [r[0] for r in a.select("bronze_id").collect()]
    assert len(ids_a) == len(set(ids_a)) == 3 * raw.count()
    assert sorted(ids_a) == sorted(r[0] for r in b.select("bronze_id").collect())


def test_silver_plus_quarantine_is_every_line(spark, small_dir):
    lay = jobs.layers(spark, small_dir, ids=True)
    n = lay.raw.count()
    assert lay.silver.count() + lay.quarantine.count() == n
    valid = lay.silver.filter("is_valid").count()
    assert lay.hourly.agg(F.sum("total_accesses")).first()[0] == valid
    assert lay.daily.agg(F.sum("total_accesses")).first()[0] == valid
    assert lay.type_summary.agg(F.sum("total_accesses")).first()[0] == lay.silver.count()


def test_bronze_rerun_adds_nothing_and_silver_is_replaced(spark, small_dir, scratch):
    wh = Warehouse(os.path.join(scratch, "wh"))
    raw = jobs.raw_log(spark, small_dir)
    first = etl.bronze_ingest(spark, raw, wh)
    assert first == raw.count()
    assert etl.bronze_ingest(spark, raw, wh) == 0
    etl.silver_load(spark, wh)
    before = _rows(spark.read.parquet(wh.path(etl.SILVER)))
    etl.silver_load(spark, wh)
    assert _rows(spark.read.parquet(wh.path(etl.SILVER))) == before
    # Stored silver equals the lazily built one, ids included.
    lazy = jobs.layers(spark, small_dir, ids=True).silver
    assert _rows(lazy) == _rows(spark.read.parquet(wh.path(etl.SILVER)).select(*lazy.columns))


def test_silver_load_searches_repeated_keys_once(spark, small_dir, scratch, monkeypatch):
    wh, found, search = Warehouse(os.path.join(scratch, "wh")), [], etl.C.duplicate_groups
    etl.bronze_ingest(spark, jobs.raw_log(spark, small_dir), wh)
    monkeypatch.setattr(etl.C, "duplicate_groups", lambda *args: found.append(args) or search(*args))
    etl.silver_load(spark, wh)
    assert len(found) == 1


def test_first_daily_run_reads_no_line_just_to_count_it(spark, small_dir, scratch, monkeypatch):
    raw = jobs.raw_log(spark, small_dir)
    n, counted = raw.count(), []
    monkeypatch.setattr(raw, "count", lambda: counted.append(1) or n)
    logs = [etl.etl_daily_run(spark, raw, Warehouse(os.path.join(scratch, "wh"))).first() for _ in range(2)]
    assert [(r.records_processed, r.records_inserted) for r in logs] == [(n, n), (n, 0)] and len(counted) == 1


def test_daily_run_logs_every_stage(spark, small_dir, scratch):
    wh = Warehouse(os.path.join(scratch, "wh"))
    raw = jobs.raw_log(spark, small_dir)
    log = {r.stage: r for r in etl.etl_daily_run(spark, raw, wh).collect()}
    assert list(log) == list(etl.STAGES)
    n = raw.count()
    assert (log["extract_to_bronze"].records_processed, log["extract_to_bronze"].records_inserted) == (n, n)
    t = log["transform_to_silver"]
    assert t.records_processed == n and t.records_inserted + t.records_failed == n
    if log["load_to_gold"].status == "FAILED":
        assert log["validate_data"].status == "SKIPPED"
    again = {r.stage: r for r in etl.etl_daily_run(spark, raw, wh).collect()}
    assert again["extract_to_bronze"].records_inserted == 0
    assert spark.read.parquet(wh.path(etl.BRONZE)).count() == n


def test_clash_free_run_validates_and_feeds_the_run_report(spark, scratch):
    """Three entries of one morning, made up for the test, the last with an invalid plate."""
    lines = [("f.csv", "2024-03-04", f"07:0{i}:00", "sedan", plate, "1", "no", "no", None, "no", "no", "no", "2024")
             for i, plate in enumerate(("ABC-123", "XYZ-987", "A1"))]
    wh = Warehouse(os.path.join(scratch, "wh"))
    raw = spark.createDataFrame(lines, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    assert {r.status for r in etl.etl_daily_run(spark, raw, wh).collect()} == {"SUCCESS"}
    log = wh.read(spark, etl.RUN_LOG)
    details = json.loads(log.filter(F.col("task_id") == "validate_data").first().details)
    assert sorted(details["layer_counts"].values()) == [1, 3, 3] and details["validity_rate"]["valid"] == 2
    report = {r.task_id: r.success_pct for r in run_success_rate(log).collect()}
    assert len(report) == 4 and report["extract_to_bronze"] == 100


def test_empty_input_skips_later_stages(spark, scratch):
    wh = Warehouse(os.path.join(scratch, "wh"))
    empty = spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    log = {r.stage: r.status for r in etl.etl_daily_run(spark, empty, wh).collect()}
    assert log == {"extract_to_bronze": "SUCCESS", "transform_to_silver": "SKIPPED",
                   "load_to_gold": "SKIPPED", "validate_data": "SKIPPED"}


def test_legacy_load_reports_its_counts(spark, small_dir, scratch):
    wh = Warehouse(os.path.join(scratch, "wh"))
    loads = spark.read.parquet(os.path.join(small_dir, "raw_loads.parquet"))
    rep = etl.legacy_silver_load(spark, loads, wh)
    assert rep.status == "SUCCESS" and rep.processed == loads.count()
    assert rep.malformed == jobs.malformed_payloads(spark, small_dir).count()
    assert rep.inserted + rep.failed + rep.malformed == rep.processed
    first = etl.legacy_silver_load(spark, loads, wh, limit=10)
    ids = [r.id for r in loads.orderBy("id").limit(10).collect()]
    assert first.processed == 10 and {r.bronze_id for r in wh.read(spark, etl.LEGACY_RECORDS).collect()} <= set(ids)
    assert etl.legacy_silver_load(spark, loads.limit(0), wh).status == "NO_DATA"
    assert [r.processed for r in wh.read(spark, etl.LEGACY_REPORTS).orderBy("processed").collect()] == [0, 10, rep.processed]


def made_up_lines(spark, days, file="f.csv"):
    """Valid entries at seven in the morning, made up for the test."""
    rows = [(file, day, "07:00:00", "sedan", f"ABC-{i:03}", "1", "no", "no", None, "no", "no", "no", day[:4]) for i, day in enumerate(days)]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))


def files_of(path):
    return {os.path.join(folder, f) for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_new_lines_rewrite_only_their_year(spark, scratch):
    wh = Warehouse(os.path.join(scratch, "wh"))
    days = ["2022-03-04", "2023-03-04", "2023-03-05"]
    etl.etl_daily_run(spark, made_up_lines(spark, days), wh)
    before = files_of(wh.path(etl.SILVER))
    etl.etl_daily_run(spark, made_up_lines(spark, days).union(made_up_lines(spark, ["2023-06-01"], "g.csv")), wh)
    kept = before & files_of(wh.path(etl.SILVER))
    assert {os.path.basename(os.path.dirname(f)) for f in before - kept} == {"event_year=2023"} and kept
    assert wh.read(spark, etl.SILVER).count() == 4 and etl.pending_years(spark, wh) == []


def test_a_stopped_run_is_made_up_for(spark, scratch):
    wh = Warehouse(os.path.join(scratch, "wh"))
    etl.etl_daily_run(spark, made_up_lines(spark, ["2022-03-04"]), wh)
    etl.bronze_ingest(spark, made_up_lines(spark, ["2023-03-04"], "g.csv"), wh)  # and no silver after it
    assert etl.pending_years(spark, wh) == [2023]
    etl.etl_daily_run(spark, made_up_lines(spark, ["2022-03-04"]), wh)
    assert wh.read(spark, etl.SILVER).count() == 2


def test_a_failed_write_is_raised_after_the_others(spark):
    done = []
    with pytest.raises(ValueError, match="broken"):
        side_by_side(spark, {"bad": lambda: int("broken"), "good": lambda: done.append(spark.range(3).count())})
    assert done == [3]


def test_gold_jobs_store_what_they_return(spark, small_dir):
    hourly, summary = jobs.gold_hourly(spark, small_dir), jobs.gold_type_summary(spark, small_dir)
    assert "gold_hourly" in hourly.inputFiles()[0]
    assert spark.read.parquet(os.path.dirname(summary.inputFiles()[0])).filter("updated_at is null").count() == 0
