"""Physical-plan checks: no Python evaluation in the hot path, top-k for limits, no cross joins."""

import pytest

from portico import jobs
from portico.operators import conform as C

HOT = ("gold_hourly", "gold_daily", "hour_alerts", "critical_hours", "top_plates", "validation_summary",
       "file_load_audit", "quarantine_rows", "timestamp_parse")
STORED = ("insight_report", "usage_cube", "peak_occupancy", "legacy_migration", "reporting_views")
LIMITED = ("hour_alerts", "peak_hours", "top_plates", "anomalies", "off_hours_access", "top_hours_status")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HOT)
def test_no_python_or_cross_join(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


@pytest.mark.parametrize("name", LIMITED)
def test_limits_plan_as_top_k(spark, small_dir, name):
    assert "TakeOrderedAndProject" in _plan(getattr(jobs, name)(spark, small_dir))


def _reads_raw_log(df):
    return any("gate_log" in file for file in df.inputFiles())


@pytest.mark.parametrize("name", STORED)
def test_reports_with_many_reads_start_from_stored_records(spark, small_dir, name):
    assert not _reads_raw_log(getattr(jobs, name)(spark, small_dir))


def test_forecast_starts_from_a_stored_hourly_table(spark, small_dir, monkeypatch):
    monkeypatch.setattr(jobs.L, "hourly_demand_forecast", lambda hourly: hourly)
    assert not _reads_raw_log(jobs.hourly_demand_forecast(spark, small_dir))


def test_vehicle_register_reads_the_log_once(spark, small_dir):
    plan = _plan(jobs.vehicle_register(spark, small_dir))
    assert plan.count("FileScan") == 1


def test_stored_records_are_told_apart_by_plain_comparisons(spark, small_dir):
    plan = C.storable(jobs.layers(spark, small_dir).conformed)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("lambda" in line for line in filters)
