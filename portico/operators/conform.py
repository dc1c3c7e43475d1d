"""From raw text fields to typed, validated access records (silver) and refused rows.

``conform`` applies every rule in one projection.  Duplicate marking is the only step that
moves rows between nodes: (plate, timestamp) groups are counted with a map-side combined
aggregate, and only the groups held more than once are joined back.  Adaptive execution
broadcasts that key set when it turns out small and otherwise splits skewed partitions
of the sort-merge join, so one busy key never lands whole on a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portico.functions.cleanse import (
    DUPLICATE_MARK,
    TS_EMPTY,
    TS_UNPARSEABLE,
    clean_plate,
    collect_errors,
    digits_to_int,
    clean_type_text,
    iso_date,
    normalize_flag,
    time_band,
    time_hour,
    timestamp_of,
    validate_plate,
    vehicle_type_from_clean,
    weekday_name,
)
from portico.functions.text import strip
from portico.schemas import CONFORMED_COLUMNS, QUARANTINE_COLUMNS, SILVER_COLUMNS

DUPLICATE_KEYS = ("plate", "event_ts")

# Storage limits of the silver table: a record breaking one is refused into quarantine.
MAX_PLATE_LEN, MAX_TYPE_LEN, MAX_PHOTO_LEN = 20, 50, 255


def _timestamp_stage(df: DataFrame) -> DataFrame:
    """Add event_date, event_hour, event_ts and the private ``_ts_missing`` flag.

    Each intermediate (stripped text, date, hour) is its own column, so later projections
    read it by name instead of recomputing it.
    """
    df = df.select(
        "*",
        (F.col("fecha").isNull() | F.col("hora").isNull()).alias("_ts_missing"),
        strip("fecha").alias("_fecha"),
        strip("hora").alias("_hora"),
    )
    df = df.select("*", iso_date(F.col("_fecha")).alias("event_date"), time_hour(F.col("_hora")).alias("event_hour"))
    return df.select("*", timestamp_of(*map(F.col, ("_fecha", "_hora", "event_date", "event_hour"))).alias("event_ts"))


def duplicate_key_fields(records: DataFrame) -> DataFrame:
    """Only the duplicate keys (cleaned plate, parsed timestamp) of raw records.

    A narrow projection of three raw columns, so counting keys never runs the other rules.
    """
    keys = records.select(clean_plate("placa").alias("plate"), "fecha", "hora")
    return _timestamp_stage(keys).select(*DUPLICATE_KEYS)


def conform_fields(records: DataFrame, keep=()) -> DataFrame:
    """Typed and validated columns for raw text fields, before duplicate marking.

    ``records`` holds the raw fields under their log names (fecha, hora, ...) and
    ``bronze_id``; ``keep`` lists extra columns to carry through (e.g. source_file).

    The rules run in a few stacked projections: each intermediate (a stripped text, the
    parts of a date) is computed once and read by name afterwards, so no regular expression
    is evaluated twice for one value.  A fence between them keeps the generated methods
    under the 8,000 bytes that the JVM compiles.
    """
    fields = _fence(records.select(
        *keep,
        F.col("bronze_id").cast("long").alias("bronze_id"),
        "fecha", "hora", "tipo_vehiculo",
        clean_type_text("tipo_vehiculo").alias("_vt_clean"),
        clean_plate("placa").alias("plate"),
        digits_to_int("barra_acceso").alias("gate"),
        normalize_flag("engomado").alias("has_sticker"),
        normalize_flag("bitacora").alias("has_logbook"),
        F.col("foto").alias("photo"),
        normalize_flag("capacidad_sobrepasada").alias("over_capacity"),
        normalize_flag("descanso_oficial").alias("is_holiday"),
        normalize_flag("vacacional").alias("is_vacation"),
        digits_to_int("anio").alias("year"),
    ))
    vehicle_type, type_error = vehicle_type_from_clean(F.col("_vt_clean"), F.col("tipo_vehiculo"))
    stage = _timestamp_stage(fields).select("*", vehicle_type.alias("vehicle_type"), type_error.alias("_type_error"))
    out = stage.select(
        *keep,
        *[c for c in CONFORMED_COLUMNS if c in stage.columns],
        collect_errors(*_errors()).alias("validation_errors"),
    )
    out = out.select(
        "*",
        F.col("validation_errors").isNull().alias("is_valid"),
        weekday_name("event_date").alias("weekday"),
        time_band("event_hour").alias("time_band"),
    )
    return _fence(out)


def _errors() -> tuple[Column, ...]:
    """The possible errors of a record, NULL where a rule is kept."""
    ts_error = F.when(F.col("_ts_missing"), F.lit(TS_EMPTY)).when(F.col("event_ts").isNull(), F.lit(TS_UNPARSEABLE))
    return ts_error, F.col("_type_error"), validate_plate(F.col("plate"))


def validity(records: DataFrame, keep=()) -> DataFrame:
    """Only ``is_valid`` of raw records, and ``keep``, from the fields that decide it."""
    fields = records.select(*keep, "fecha", "hora", "tipo_vehiculo", clean_type_text("tipo_vehiculo").alias("_vt_clean"), clean_plate("placa").alias("plate"))
    _, type_error = vehicle_type_from_clean(F.col("_vt_clean"), F.col("tipo_vehiculo"))
    stage = _timestamp_stage(fields).select("*", type_error.alias("_type_error"))
    return stage.select(*keep, F.coalesce(*_errors()).isNull().alias("is_valid"))


def _fence(df: DataFrame) -> DataFrame:
    """Pass every column through a one-row generator so later filters stay above it.

    Catalyst pushes a filter (is_valid, storable) below projections by substituting each
    alias with its expression, which would re-run the whole parse chain inside the
    filter, once per reference and without common-subexpression elimination.  A filter on
    a generator's output cannot move below the generator, so each intermediate is
    computed exactly once per row (about 7x faster on the hourly roll-up).
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def duplicate_groups(records: DataFrame, keys=DUPLICATE_KEYS) -> DataFrame:
    """(keys..., rows) for every key combination held by two or more records; NULL matches NULL."""
    return records.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def mark_duplicates(records: DataFrame, keys=DUPLICATE_KEYS, mark=DUPLICATE_MARK,
                    key_rows: DataFrame | None = None, groups: DataFrame | None = None) -> DataFrame:
    """Add ``duplicate_marker``: ``mark`` on every record of a repeated key, else NULL.

    No record is dropped or made invalid.  Keys compare null-safely.  ``key_rows`` (one row
    per record, only the key columns) may supply the keys from a cheaper plan, and ``groups``
    the repeated keys where they were found before.
    """
    if groups is None:
        groups = duplicate_groups(key_rows if key_rows is not None else records, keys)
    groups = groups.select(
        *[F.col(k).alias(f"_dk{i}") for i, k in enumerate(keys)], F.lit(mark).alias("duplicate_marker")
    )
    cond = [records[k].eqNullSafe(groups[f"_dk{i}"]) for i, k in enumerate(keys)]
    joined = records.join(groups, cond, "left")
    return joined.select(*records.columns, "duplicate_marker")


def conform(records: DataFrame, keep=(), marks: bool = True) -> DataFrame:
    """All conformed columns (validation, duplicate marks, weekday, band) plus ``keep``.

    Without ``marks`` the duplicate mark is NULL and the records are neither read twice nor
    joined.
    """
    if not marks:
        fields = conform_fields(records, keep).withColumn("duplicate_marker", F.lit(None).cast("string"))
        return fields.select(*keep, *CONFORMED_COLUMNS)
    marked = mark_duplicates(conform_fields(records, keep), key_rows=duplicate_key_fields(records))
    return marked.select(*keep, *CONFORMED_COLUMNS)


def _refusals() -> dict[str, Column]:
    """Whether the silver table cannot store a conformed record, per column, in a fixed order."""
    def longer(c: str, most: int) -> Column:
        return F.coalesce(F.length(c) > most, F.lit(False))

    return {
        "event_ts": F.col("event_ts").isNull(),
        "plate": F.col("plate").isNull() | longer("plate", MAX_PLATE_LEN),
        "year": F.col("year").isNull(),
        "vehicle_type": longer("vehicle_type", MAX_TYPE_LEN),
        "photo": longer("photo", MAX_PHOTO_LEN),
    }


def refused() -> Column:
    """Whether the silver table cannot store a conformed record."""
    return reduce(Column.__or__, _refusals().values())


def reject_reasons() -> Column:
    """Why the silver table cannot store a conformed record, in a fixed order; NULL if storable."""
    return F.when(refused(), F.array_compact(F.array(*[F.when(found, F.lit(c)) for c, found in _refusals().items()])))


def with_reject_reasons(conformed: DataFrame) -> DataFrame:
    return conformed.withColumn("reject_reasons", reject_reasons())


def storable(conformed: DataFrame) -> DataFrame:
    """Conformed records the silver table accepts, valid or not, with ``event_year``."""
    return conformed.filter(~refused()).withColumn("event_year", F.year("event_date"))


def silver_rows(conformed: DataFrame, keep=()) -> DataFrame:
    """The accepted records in the columns of the silver table."""
    return storable(conformed).select(*keep, *SILVER_COLUMNS)


def quarantine_rows(conformed: DataFrame, keep=()) -> DataFrame:
    """Conformed records the silver table refuses, with every reason that applies."""
    return with_reject_reasons(conformed.filter(refused())).select(*keep, *QUARANTINE_COLUMNS)
