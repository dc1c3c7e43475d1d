"""Legacy history and versions of the daily table, on rows made up for the tests."""

import json

from portico.plans.layers import Layers
from portico.plans.migration import MALFORMED, RECORDS, REPORT, migrate_history
from portico.plans.versions import read_version, save_version, version_diff
from portico.schemas import RAW_COLUMNS
from portico.sources.sinks import Warehouse

RAW = ", ".join(f"{c} string" for c in RAW_COLUMNS)


def line(plate, time="07:10:00", day="2024-03-04", gate="1"):
    return ("f.csv", day, time, "sedan", plate, gate, "no", "no", None, "no", "no", "no", day[:4])


def payload(plate, time="07:10:00"):
    return json.dumps({"fecha": "2024-03-04", "hora": time, "tipo_vehiculo": "sedan", "placa": plate, "año": "2024.0"})


def test_legacy_history_fills_the_hourly_table(spark, scratch):
    silver = Layers(spark.createDataFrame([line("ABC-123")], RAW), ids=False).unmarked
    texts = [("a", payload("ABC-123")), ("a", payload("NEW-111")), ("a", payload("NEW-111")), ("b", payload("NEW-111")),
             ("a", payload("NEW-222", "99:00:00")), ("a", '{"placa": "cut')]
    loads = spark.createDataFrame([(i, file, 2024, text) for i, (file, text) in enumerate(texts)], "id long, source_file string, year int, raw_record string")
    loads = loads.selectExpr("*", "timestamp'2024-04-01' raw_loaded_at")
    wh = Warehouse(scratch)
    hourly = migrate_history(loads, silver, wh).collect()
    assert [(r.event_hour, r.year, r.total_accesses) for r in hourly] == [(7, 2024, 3)]
    assert {r.outcome: r.records for r in wh.read(spark, REPORT).collect()} == {"kept": 2, "reloaded": 1, "refused": 1, "already_delivered": 1}
    assert [r.id for r in wh.read(spark, MALFORMED).collect()] == [5]
    assert wh.read(spark, RECORDS).filter("outcome = 'refused'").first().reject_reasons == ["event_ts"]


def test_versions_list_what_changed(spark, scratch):
    wh = Warehouse(scratch)
    days = {"old": [line("ABC-123"), line("ABC-123", day="2024-03-05"), line("ABC-123", day="2024-03-06")],
            "new": [line("ABC-123"), line("ABC-123", day="2024-03-05", gate="2"), line("ABC-123", day="2024-03-07")]}
    for version, lines in days.items():
        save_version(Layers(spark.createDataFrame(lines, RAW), ids=False).daily, wh, version)
    rows = version_diff(read_version(spark, wh, "old"), read_version(spark, wh, "new")).collect()
    assert sorted((r.event_date.day, r.change, r.old_accesses, r.new_accesses) for r in rows) == [(5, "changed", 1, 1), (6, "removed", 1, None), (7, "added", None, 1)]
