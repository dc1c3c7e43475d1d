"""Round-trip and brute-force checks for jobs without reference SQL."""

import json
import os

from portico import jobs
from portico.operators import conform as C
from portico.operators.gold import CATALOG_SEED, seed_catalog
from portico.schemas import HOURLY_TABLE_SPEC, RAW_FIELDS, YEAR_HEADER
from portico.sources import sinks


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_legacy_payloads_round_trip_through_python_json(spark, small_dir):
    """Unpacking payloads in Spark equals unpacking them one by one with Python's json."""
    loads = spark.read.parquet(os.path.join(small_dir, "raw_loads.parquet")).select("id", "raw_record").collect()
    rows = []
    for r in loads:
        try:
            obj = json.loads(r.raw_record)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        vals = []
        for f in RAW_FIELDS:
            v = obj.get(YEAR_HEADER if f == "anio" else f)
            vals.append(None if v is None else v if isinstance(v, str) else json.dumps(v))
        rows.append((r.id, *vals))
    schema = "bronze_id long, " + ", ".join(f"{f} string" for f in RAW_FIELDS)
    expected = C.conform(spark.createDataFrame(rows, schema))
    assert _rows(jobs.silver_conform(spark, small_dir)) == _rows(expected)


def test_catalog_seed_adds_only_missing_codes(spark, small_dir, scratch):
    catalog = spark.read.parquet(os.path.join(small_dir, "vehicle_types.parquet"))
    path = os.path.join(scratch, "catalog")
    first = {r.tipo_vehiculo: r for r in seed_catalog(spark, catalog, path).collect()}
    existing = {r.tipo_vehiculo: r for r in catalog.collect()}
    assert set(first) == set(existing) | {c for c, _, _ in CATALOG_SEED}
    for code, row in existing.items():
        assert (first[code].descripcion, first[code].es_activo) == (row.descripcion, row.es_activo)
    again = seed_catalog(spark, spark.read.parquet(path), os.path.join(scratch, "catalog2"))
    assert _rows(again) == _rows(spark.read.parquet(path))


def test_table_shape_orders_casts_and_defaults(spark):
    df = spark.createDataFrame([("2024-03-04", 7, None, "x")], "event_date string, event_hour int, total_accesses long, extra string")
    shaped = sinks.table_shape(df, HOURLY_TABLE_SPEC, run_ts="2024-03-05 00:00:00")
    r = shaped.first()
    assert shaped.columns == [c.name for c in HOURLY_TABLE_SPEC] + ["created_at", "updated_at"]
    assert (r.total_accesses, r.over_capacity_count, r.is_holiday) == (0, 0, False)
    assert str(r.event_date) == "2024-03-04" and r.vehicle_type is None and r.created_at == r.updated_at


def test_csv_fields_with_quotes_and_line_breaks(spark, scratch):
    from portico.schemas import RAW_COLUMNS, YEAR_HEADER
    from portico.sources.scan import read_log_csv

    header = ["año" if c == "anio" else c for c in RAW_COLUMNS if c != "source_file"]
    assert YEAR_HEADER in header
    # Made-up line: a type with doubled quotes and a photo path with a line break.
    values = {"tipo_vehiculo": '"Auto ""rojo"""', "foto": '"a\nb"', "placa": "ABC-123"}
    with open(os.path.join(scratch, "accesos_t001_202401.csv"), "w", encoding="utf-8") as f:
        f.write(",".join(header) + "\n" + ",".join(values.get(c, "1") for c in header) + "\n")
    row = read_log_csv(spark, scratch).collect()
    assert len(row) == 1 and row[0].tipo_vehiculo == 'Auto "rojo"' and row[0].foto == "a\nb" and row[0].placa == "ABC-123" and row[0].anio == "1"


def test_gold_and_plain_reports_read_the_log_once(spark, small_dir):
    from portico import jobs

    for job in (jobs.gold_hourly, jobs.gold_type_summary, jobs.validity_rate):
        plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [") == 1 and "Join" not in plan


def test_gold_refresh_forgets_vanished_types(spark, small_dir, scratch):
    from portico.plans.etl import SILVER, TYPE_SUMMARY, gold_refresh
    from portico.plans.layers import Layers

    silver = Layers(jobs.raw_log(spark, small_dir), ids=False).silver
    wh = sinks.Warehouse(os.path.join(scratch, "gold"))
    sinks.full_refresh(silver, wh.path(SILVER))
    before = gold_refresh(spark, wh).row_counts[TYPE_SUMMARY]
    sinks.full_refresh(silver.filter("vehicle_type <> 'sedan'"), wh.path(SILVER))
    assert gold_refresh(spark, wh).row_counts[TYPE_SUMMARY] < before
    assert wh.read(spark, TYPE_SUMMARY).filter("vehicle_type = 'sedan'").isEmpty()
