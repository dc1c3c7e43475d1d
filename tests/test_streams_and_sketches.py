"""Streaming loads resume without loss or repeats; sketches stay within their error bounds."""

import csv
import glob
import os
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from portico import jobs
from portico.operators import conform as C
from portico.operators import learn as L
from portico.operators import reports as R
from portico.plans import etl
from portico.plans.layers import Layers
from portico.schemas import RAW_COLUMNS, RAW_FIELDS
from portico.sources.scan import read_log_csv
from portico.sources.sinks import DuplicateKeyError, Warehouse, upsert

HEADER = [("año" if f == "anio" else f) for f in RAW_FIELDS]
# Made-up log lines for the test: a repeated line, a late line, junk values and blanks.
LINES_A = [
    ["2024-03-04", "07:10:00", "Sedán", "abc-123", "1", "sí", "no", "img_1.jpg", "no", "no", "no", "2024"],
    ["2024-03-04", "07:10:00", "Sedán", "abc-123", "1", "sí", "no", "img_1.jpg", "no", "no", "no", "2024"],
    ["2024-03-04", "07:20:00", "moto", "XYZ-987", "2", "SI", "NA", "", "sí", "no", "no", "2024"],
    ["2024-03-05", "25:61:00", " ", "A1", "x", "quizá", "0", "img_3.jpg", "no", "no", "no", "dos mil"],
]
LINES_B = [
    ["2024-03-04", "07:10:00", "sedan", " ABC-123 ", "2", "no", "no", "img_4.jpg", "sí", "no", "no", "2024"],
    ["2024-04-01", "08:00:00", "suv", "QWE-555", "1", "no", "si", "img_5.jpg", "no", "si", "no", "2024"],
]


def _write_csv(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(HEADER)
        w.writerows(lines)
    return path


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_csv_scan_reads_text_and_tokens(spark, scratch):
    _write_csv(os.path.join(scratch, "in"), "accesos_t001_202403.csv", LINES_A)
    df = read_log_csv(spark, os.path.join(scratch, "in"))
    rows = df.collect()
    assert len(rows) == 4 and rows[0].source_file == "accesos_t001_202403.csv"
    assert rows[2].bitacora is None and rows[2].foto is None and rows[3].tipo_vehiculo == " "


def test_upsert_replaces_and_inserts(spark):
    schema = "k string, v long, updated_at timestamp_ntz"
    target = spark.createDataFrame([("a", 5, None), ("b", 1, None), (None, 7, None)], schema)
    source = spark.createDataFrame([("a", 2), ("c", 3), (None, None)], "k string, v long")
    got = {r.k: (r.v, r.updated_at is not None) for r in upsert(target, source, ["k"], "2024-01-01 00:00:00").collect()}
    assert got == {"a": (2, True), "b": (1, False), "c": (3, True), None: (None, True)}
    dup = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v long")
    try:
        upsert(target, dup, ["k"], "2024-01-01 00:00:00")
        raise AssertionError("duplicate source keys must be refused")
    except DuplicateKeyError:
        pass


def test_classifier_ranks_held_out_entries(spark):
    """Made-up entries of 100 days; mornings are mostly over capacity, evenings rarely."""
    entries = spark.range(12_000).selectExpr(
        "date_add(date'2024-01-01', cast(id % 100 as int)) event_date", "cast(7 + (id div 100) % 12 as int) event_hour", "'sedan' vehicle_type",
        "pmod(xxhash64(id), 100) < if((id div 100) % 12 < 2, 70, 4) over_capacity", "false is_holiday", "false is_vacation", "true is_valid")
    quality = L.classifier_quality(L.overcapacity_classifier(entries))
    assert quality["auc"] > 0.7 and 0.05 < quality["predicted_rate"] < 0.4


def test_forecast_beats_the_mean_and_covers_coming_days(spark):
    """Made-up counts of 200 days: busy mornings, quiet weekends, no row for empty hours."""
    hourly = spark.range(200 * 24).selectExpr(
        "date_add(date'2024-01-01', cast(id div 24 as int)) event_date", "cast(id % 24 as int) event_hour", "'sedan' vehicle_type", "2024 year",
        "false is_holiday", "false is_vacation").selectExpr("*", "if(event_hour between 7 and 9, 20, 2) + pmod(hash(event_date, event_hour), 3) total_accesses")
    hourly = hourly.filter("dayofweek(event_date) between 2 and 6 and event_hour > 5")
    forecast = L.hourly_demand_forecast(hourly).cache()
    error = L.forecast_error(forecast)
    assert error["rmse"] < 0.5 * error["baseline"] and forecast.filter("forecast_accesses < 0").count() == 0
    coming = forecast.filter("observed_accesses is null")
    assert coming.count() == 7 * 24 and coming.agg(F.min("event_date")).first()[0] == hourly.agg(F.max("event_date")).first()[0] + timedelta(days=1)


def test_demand_covers_all_history_without_empty_months(spark):
    """Made-up entries, one a day for five years, and a stray one of 1900."""
    hourly = spark.range(1826).selectExpr("date_add(date'2019-01-01', cast(id as int)) event_date").union(spark.sql("select date'1900-03-30'"))
    hourly = hourly.selectExpr("*", "8 event_hour", "'sedan' vehicle_type", "false is_holiday", "false is_vacation", "1 total_accesses")
    days = L.demand_features(hourly).groupBy("event_date").agg(F.sum("label").alias("entries"))
    assert days.agg(F.sum("entries"), F.count("*")).first()[:] == (1827, 2 + 1826 + 7)


def test_golden_day(spark):
    """Six sedan entries on one Monday, one with an invalid plate (made up for the test)."""
    times = [("07:10:00", "no"), ("07:20:00", "sí"), ("08:05:00", "no"), ("08:06:00", "no"), ("13:00:00", "no")]
    rows = [("f.csv", "2024-03-04", t, "sedan", f"PLT-10{i}", "1", "no", "no", None, oc, "no", "no", "2024")
            for i, (t, oc) in enumerate(times)]
    rows.append(("f.csv", "2024-03-04", "09:00:00", "sedan", "A1", "1", "no", "no", None, "no", "no", "no", "2024"))
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["source_file"] + list(RAW_FIELDS)))
    lay = Layers(raw, ids=False)
    hourly = sorted((r.event_hour, r.total_accesses, r.over_capacity_count) for r in lay.hourly.collect())
    assert hourly == [(7, 2, 1), (8, 2, 0), (13, 1, 0)]
    d = lay.daily.first()
    assert (d.total_accesses, d.over_capacity_events, d.weekday, float(d.avg_per_hour), d.peak_hour, d.peak_value) == \
        (5, 1, "Monday", 1.67, 7, 2)
    s = lay.type_summary.first()
    assert (s.total_accesses, s.valid_accesses, s.invalid_accesses, float(s.valid_pct), s.active_days) == (6, 5, 1, 83.33, 1)
    assert R.daily_consolidated(lay.daily).first().weekday_num == 1
    crit = R.critical_hours(lay.hourly).collect()
    assert [(c.event_hour, c.occupancy_level) for c in crit] == [(7, "Alto")]
    both = R.holiday_comparison(lay.daily).collect()
    assert [(b.day_type, b.records, b.avg_accesses, b.total_accesses) for b in both] == \
        [("Descanso Oficial", 0, None, None), ("Día Normal", 1, Decimal("5.00"), 5)]
    assert etl.STAGES[0] == "extract_to_bronze"


def test_validity_alone_needs_no_other_field(spark, small_dir):
    raw = jobs.raw_log(spark, small_dir).select(F.monotonically_increasing_id().alias("bronze_id"), *RAW_COLUMNS)
    alone = C.validity(raw, keep=("bronze_id",))
    whole = C.conform_fields(raw).select("bronze_id", "is_valid")
    assert alone.exceptAll(whole).isEmpty() and alone.count() == whole.count()
    assert "engomado" not in alone._jdf.queryExecution().executedPlan().toString()
