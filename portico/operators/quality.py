"""Data-quality views: how each rule treats the raw values, summaries, constraints, audits.

The rule profiles group by distinct raw value first (a combined aggregate), then apply the
rule once per distinct value, so the work of a rule is proportional to the variety of the
input rather than its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portico.functions.cleanse import (
    DUPLICATE_MARK,
    clean_plate,
    digits_to_int,
    flag_recognised,
    normalize_flag,
    normalize_vehicle_type,
    parse_timestamp,
    validate_plate,
)
from portico.functions.numeric import pct
from portico.functions.text import NULL_TOKENS, WHITESPACE
from portico.operators.conform import (
    DUPLICATE_KEYS,
    MAX_PHOTO_LEN,
    MAX_PLATE_LEN,
    MAX_TYPE_LEN,
    duplicate_groups,
    reject_reasons,
)
from portico.schemas import FLAG_FIELDS, RAW_COLUMNS


def _rows():
    return F.count(F.lit(1))


def _distinct_values(raw: DataFrame, *cols: str) -> DataFrame:
    return raw.groupBy(*cols).agg(_rows().alias("rows"))


def vehicle_type_profile(raw: DataFrame) -> DataFrame:
    """Standard code (or error) for every distinct raw vehicle-type text, with its row count."""
    vt, err = normalize_vehicle_type("tipo_vehiculo")
    return _distinct_values(raw, "tipo_vehiculo").select(
        F.col("tipo_vehiculo").alias("raw_type"), vt.alias("vehicle_type"), err.alias("type_error"), "rows"
    )


def plate_profile(raw: DataFrame) -> DataFrame:
    """Cleaned plate and first failing check for every distinct raw plate, with its row count."""
    return _distinct_values(raw, "placa").select(
        F.col("placa").alias("raw_plate"), clean_plate("placa").alias("plate"), "rows"
    ).select("raw_plate", "plate", validate_plate(F.col("plate")).alias("plate_error"), "rows")


def timestamp_profile(raw: DataFrame) -> DataFrame:
    """Parsed date, hour, timestamp and error for every distinct (fecha, hora) pair."""
    d, h, ts, err = parse_timestamp("fecha", "hora")
    return _distinct_values(raw, "fecha", "hora").select(
        "fecha", "hora", d.alias("event_date"), h.alias("event_hour"), ts.alias("event_ts"),
        err.alias("ts_error"), "rows",
    )


def _per_field(raw: DataFrame, fields) -> DataFrame:
    """(field, raw_value) pairs of several columns, counted, without a cross product."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value")) for f in fields
    ]))
    return raw.select(pairs.alias("p")).select("p.*").groupBy("field", "raw_value").agg(_rows().alias("rows"))


def flag_profile(raw: DataFrame, fields=FLAG_FIELDS) -> DataFrame:
    """Boolean value and whether the token is recognised, per flag field and distinct token."""
    return _per_field(raw, fields).select(
        "field", "raw_value", normalize_flag("raw_value").alias("value"),
        flag_recognised("raw_value").alias("recognised"), "rows",
    )


def gate_year_profile(raw: DataFrame, fields=("barra_acceso", "anio")) -> DataFrame:
    """Integer reading of the gate and year texts per distinct value."""
    return _per_field(raw, fields).select(
        "field", "raw_value", digits_to_int("raw_value").alias("value"), "rows"
    )


def validation_summary(conformed: DataFrame) -> DataFrame:
    """One row over all conformed records (before refusal): validity, duplicates, spread."""
    agg = conformed.agg(
        _rows().alias("total_records"),
        F.count_if(F.col("is_valid")).cast("long").alias("valid_records"),
        F.count_if(~F.col("is_valid")).cast("long").alias("invalid_records"),
        F.count_if(F.col("duplicate_marker") == DUPLICATE_MARK).cast("long").alias("duplicates"),
        F.count_distinct("vehicle_type").alias("distinct_types"),
        F.count_distinct("plate").alias("distinct_plates"),
        F.min("event_date").alias("_lo"),
        F.max("event_date").alias("_hi"),
    )
    return agg.select(
        "total_records", "valid_records", "invalid_records",
        F.coalesce(pct("valid_records", "total_records"), F.lit(0).cast("decimal(5,2)")).alias("valid_pct"),
        "duplicates", "distinct_types", "distinct_plates",
        F.concat_ws(" a ", F.date_format("_lo", "yyyy-MM-dd"), F.date_format("_hi", "yyyy-MM-dd")).alias("date_range"),
    )


CONSTRAINT_RULES = (
    "event_date_not_null", "event_ts_not_null", "plate_not_null", "year_not_null",
    "vehicle_type_max_50", "plate_max_20", "photo_max_255", "gate_1_2", "bronze_id_unique",
    "bronze_fk", "hour_0_23", "hourly_key_unique", "daily_key_unique",
)


def constraint_check(conformed: DataFrame, bronze: DataFrame, hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Violations per storage rule of silver and gold; every rule appears, 0 when clean.

    Row-level rules are one combined aggregate; key uniqueness is a grouped count; the
    lineage rule is an anti join against bronze ids.
    """
    row_rules = conformed.agg(
        F.count_if(F.col("event_date").isNull()).alias("event_date_not_null"),
        F.count_if(F.col("event_ts").isNull()).alias("event_ts_not_null"),
        F.count_if(F.col("plate").isNull()).alias("plate_not_null"),
        F.count_if(F.col("year").isNull()).alias("year_not_null"),
        F.count_if(F.length("vehicle_type") > MAX_TYPE_LEN).alias("vehicle_type_max_50"),
        F.count_if(F.length("plate") > MAX_PLATE_LEN).alias("plate_max_20"),
        F.count_if(F.length("photo") > MAX_PHOTO_LEN).alias("photo_max_255"),
        F.count_if(F.col("gate").isNotNull() & ~F.col("gate").isin(1, 2)).alias("gate_1_2"),
    )
    id_clash = (
        conformed.groupBy("bronze_id").agg(_rows().alias("n")).filter("n > 1")
        .agg(_rows().alias("bronze_id_unique"))
    )
    orphans = (
        conformed.select("bronze_id").join(bronze.select("bronze_id"), "bronze_id", "left_anti")
        .agg(_rows().alias("bronze_fk"))
    )
    hours = hourly.agg(F.count_if(~F.col("event_hour").between(0, 23)).alias("hour_0_23"))
    hourly_keys = (
        hourly.groupBy("event_date", "event_hour", "vehicle_type").agg(_rows().alias("n"))
        .filter("n > 1").agg(_rows().alias("hourly_key_unique"))
    )
    daily_keys = (
        daily.groupBy("event_date", "vehicle_type").agg(_rows().alias("n"))
        .filter("n > 1").agg(_rows().alias("daily_key_unique"))
    )
    parts = [row_rules, id_clash, orphans, hours, hourly_keys, daily_keys]
    pieces = []
    for p in parts:
        pieces.append(p.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("rule"), F.col(c).cast("long").alias("violations")) for c in p.columns
        ])).alias("r")).select("r.*"))
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


def raw_column_profile(table: DataFrame, columns=RAW_COLUMNS, tokens=NULL_TOKENS) -> DataFrame:
    """Nulls, null-like tokens, blanks, distinct values and longest value of every raw column.

    Input is the raw table before the null-token scan.  Columns are unpivoted into
    (column, value) pairs and profiled with one grouped aggregate.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in columns
    ]))
    long = table.select(pairs.alias("p")).select("p.*")
    token = F.col("v").isin(*tokens) & (F.col("column_name") != "source_file")
    scanned = F.when(~token, F.col("v"))
    blank = F.length(F.btrim(scanned, F.lit(WHITESPACE))) == 0
    return long.groupBy("column_name").agg(
        _rows().alias("rows"),
        F.count_if(scanned.isNull()).cast("long").alias("nulls"),
        F.count_if(token).cast("long").alias("token_nulls"),
        F.count_if(scanned.isNotNull() & blank).cast("long").alias("blanks"),
        F.count_distinct(scanned).alias("distinct_values"),
        F.max(F.length(scanned)).cast("int").alias("max_length"),
    )


def file_month_start(source_file) -> F.Column:
    """First day of the month a delivered file covers: the YYYYMM after its second underscore."""
    ym = F.regexp_extract(F.get(F.split(source_file, "_"), F.lit(2)), r"\A(\d{6})", 1)
    return F.when(F.length(ym) == 6, F.try_make_timestamp_ntz(
        F.substring(ym, 1, 4).cast("int"), F.substring(ym, 5, 2).cast("int"), F.lit(1),
        F.lit(0), F.lit(0), F.lit(0),
    )).cast("date")


def file_load_audit(conformed: DataFrame) -> DataFrame:
    """Per delivered file: lines, stored, refused, valid, invalid, duplicate-marked and late records.

    ``conformed`` must carry ``source_file``.  Late records are dated before the first day
    of the month the file name covers.
    """
    stored = reject_reasons().isNull()
    return conformed.groupBy("source_file").agg(
        _rows().alias("lines"),
        F.count_if(stored).cast("long").alias("silver_rows"),
        F.count_if(~stored).cast("long").alias("quarantined"),
        F.count_if(stored & F.col("is_valid")).cast("long").alias("valid"),
        F.count_if(stored & ~F.col("is_valid")).cast("long").alias("invalid"),
        F.count_if(F.col("duplicate_marker") == DUPLICATE_MARK).cast("long").alias("duplicates"),
        F.count_if(F.col("event_date") < file_month_start(F.col("source_file"))).cast("long").alias("late_rows"),
    )


def layer_reconciliation(silver: DataFrame, hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Per date of a valid silver record: valid silver rows, hourly total, daily total, agreement."""
    s = silver.filter(F.col("is_valid")).groupBy("event_date").agg(_rows().alias("silver_valid"))
    h = hourly.groupBy("event_date").agg(F.sum("total_accesses").cast("long").alias("hourly_total"))
    d = daily.groupBy("event_date").agg(F.sum("total_accesses").cast("long").alias("daily_total"))
    out = s.join(h, "event_date", "left").join(d, "event_date", "left")
    return out.select(
        "event_date", "silver_valid", "hourly_total", "daily_total",
        F.coalesce(
            (F.col("silver_valid") == F.col("hourly_total")) & (F.col("hourly_total") == F.col("daily_total")),
            F.lit(False),
        ).alias("agrees"),
    )


def year_mismatch_report(conformed: DataFrame) -> DataFrame:
    """Records whose stated year differs from their date's year, per (year, date_year)."""
    dy = F.year("event_date")
    return (
        conformed.filter(F.col("year").isNotNull() & F.col("event_date").isNotNull() & (F.col("year") != dy))
        .groupBy("year", dy.alias("date_year"))
        .agg(_rows().alias("records"), F.count_if(F.col("is_valid")).cast("long").alias("valid_records"))
    )


def duplicate_mark_groups(conformed: DataFrame) -> DataFrame:
    """(plate, event_ts, rows) for every pair held by two or more records, NULL matching NULL."""
    return duplicate_groups(conformed, DUPLICATE_KEYS).select(*DUPLICATE_KEYS, "rows")

