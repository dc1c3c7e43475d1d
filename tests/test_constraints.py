"""Storage rules and the load check, with one violation of each rule made up for the test."""

import pytest
from pyspark.sql import functions as F

from portico import jobs
from portico.operators.gold import daily_gate_counts, gold_daily, gold_hourly
from portico.operators.quality import CONSTRAINT_RULES, constraint_check
from portico.operators.reports import bronze_load_check
from portico.plans.layers import Layers
from portico.schemas import RAW_COLUMNS


@pytest.fixture(scope="module")
def clean(spark):
    lines = [("f.csv", "2024-03-04", f"0{i}:00:00", "sedan", f"ABC-12{i}", "1", "no", "no", "p.jpg", "no", "no", "no", "2024") for i in range(3)]
    layers = Layers(spark.createDataFrame(lines, ", ".join(f"{c} string" for c in RAW_COLUMNS)))
    hourly = gold_hourly(layers.silver)
    return {"conformed": layers.conformed, "bronze": layers.bronze, "hourly": hourly, "daily": gold_daily(hourly, daily_gate_counts(layers.silver))}


def first_with(column, value):
    """A change of one record: the one whose plate ends in 0."""
    return lambda t: t | {"conformed": t["conformed"].withColumn(column, F.expr(f"if(plate = 'ABC-120', {value}, {column})"))}


def repeated(table):
    return lambda t: t | {table: t[table].union(t[table].limit(1).withColumn("year", F.lit(1999)).select(t[table].columns))}


BREAKS = {
    "event_date_not_null": first_with("event_date", "null"),
    "event_ts_not_null": first_with("event_ts", "null"),
    "plate_not_null": first_with("plate", "null"),
    "year_not_null": first_with("year", "null"),
    "vehicle_type_max_50": first_with("vehicle_type", "repeat('x', 51)"),
    "plate_max_20": first_with("plate", "repeat('A1', 11)"),
    "photo_max_255": first_with("photo", "repeat('x', 256)"),
    "gate_1_2": first_with("gate", "3"),
    "bronze_id_unique": repeated("conformed"),
    "bronze_fk": lambda t: t | {"bronze": t["bronze"].filter("raw_record not like '%ABC-120%'")},
    "hour_0_23": lambda t: t | {"hourly": t["hourly"].withColumn("event_hour", F.when(F.col("event_hour") == 0, 24).otherwise(F.col("event_hour")))},
    "hourly_key_unique": repeated("hourly"),
    "daily_key_unique": repeated("daily"),
}


def violations(tables):
    return {r.rule: r.violations for r in constraint_check(**tables).collect()}


def test_clean_tables_break_no_rule(clean):
    assert violations(clean) == dict.fromkeys(CONSTRAINT_RULES, 0)


@pytest.mark.parametrize("rule", CONSTRAINT_RULES)
def test_each_broken_rule_is_counted(clean, rule):
    assert violations(BREAKS[rule](clean)) == dict.fromkeys(CONSTRAINT_RULES, 0) | {rule: 1}


def test_constraint_job_checks_stored_bronze(spark, small_dir):
    found = {r.rule: r.violations for r in jobs.constraint_check(spark, small_dir).collect()}
    assert set(found) == set(CONSTRAINT_RULES) and found["bronze_fk"] == found["bronze_id_unique"] == 0 and found["year_not_null"] > 0


def test_load_check_compares_counts(clean):
    right, wrong = (bronze_load_check(clean["bronze"], n).first() for n in (3, 4))
    assert (right.bronze_rows, right.expected_rows, right.matches) == (3, 3, True) and right.load_date is not None
    assert (wrong.expected_rows, wrong.matches) == (4, False)
