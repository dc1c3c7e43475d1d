"""Column lists and schemas of the raw log and of every stored layer."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw CSV fields of one access-log line, in file order.  The year header is written
# 'año' in the files; tables store it as 'anio'.
RAW_FIELDS = (
    "fecha", "hora", "tipo_vehiculo", "placa", "barra_acceso", "engomado", "bitacora", "foto",
    "capacidad_sobrepasada", "descanso_oficial", "vacacional", "anio",
)
RAW_COLUMNS = ("source_file",) + RAW_FIELDS
YEAR_HEADER = "año"
FLAG_FIELDS = ("engomado", "bitacora", "capacidad_sobrepasada", "descanso_oficial", "vacacional")

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])
# Schema of a delivered CSV file, headers as written.
CSV_SCHEMA = T.StructType(
    [T.StructField(YEAR_HEADER if c == "anio" else c, T.StringType(), True) for c in RAW_FIELDS]
)

BRONZE_COLUMNS = ("bronze_id", "loaded_at", "source_file", "year", "event_date", "raw_record")
BRONZE_SCHEMA = T.StructType([
    T.StructField("bronze_id", T.LongType(), False),
    T.StructField("loaded_at", T.TimestampNTZType(), True),
    T.StructField("source_file", T.StringType(), True),
    T.StructField("year", T.IntegerType(), True),
    T.StructField("event_date", T.DateType(), True),
    T.StructField("raw_record", T.StringType(), True),
])

CONFORMED_COLUMNS = (
    "bronze_id", "event_date", "event_hour", "event_ts", "vehicle_type", "plate", "gate",
    "has_sticker", "has_logbook", "photo", "over_capacity", "is_holiday", "is_vacation", "year",
    "is_valid", "validation_errors", "duplicate_marker", "weekday", "time_band",
)
SILVER_COLUMNS = CONFORMED_COLUMNS + ("event_year",)
QUARANTINE_COLUMNS = CONFORMED_COLUMNS + ("reject_reasons",)

# What gold tables read of a silver record.
GOLD_INPUT_COLUMNS = (
    "event_date", "event_hour", "vehicle_type", "gate", "has_sticker", "has_logbook", "over_capacity",
    "is_holiday", "is_vacation", "year", "is_valid", "event_year",
)

HOURLY_KEY = ("event_date", "event_hour", "vehicle_type", "year")
HOURLY_COLUMNS = (
    "event_date", "event_hour", "vehicle_type", "total_accesses", "over_capacity_count",
    "is_holiday", "is_vacation", "year",
)
DAILY_KEY = ("event_date", "vehicle_type", "year")
DAILY_COLUMNS = (
    "event_date", "vehicle_type", "total_accesses", "accesses_by_gate", "over_capacity_events",
    "is_holiday", "is_vacation", "weekday", "year", "avg_per_hour", "peak_hour", "peak_value",
)
TYPE_SUMMARY_COLUMNS = (
    "vehicle_type", "total_accesses", "valid_accesses", "invalid_accesses", "valid_pct",
    "first_access", "last_access", "active_days", "sticker_accesses", "logbook_accesses",
    "holiday_accesses", "vacation_accesses", "over_capacity_events",
)
BAND_COLUMNS = (
    "time_band", "vehicle_type", "total_accesses", "avg_per_day", "over_capacity_events",
    "is_holiday", "is_vacation", "year",
)

# The execution log, as the reports over task runs read it.
RUN_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("dag_id", T.StringType()),
    T.StructField("task_id", T.StringType()),
    T.StructField("execution_date", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("task_start_time", T.TimestampNTZType()),
    T.StructField("task_end_time", T.TimestampNTZType()),
    T.StructField("task_duration_seconds", T.DecimalType(10, 2)),
    T.StructField("error_message", T.StringType()),
    T.StructField("records_processed", T.LongType()),
    T.StructField("records_inserted", T.LongType()),
    T.StructField("records_failed", T.LongType()),
    T.StructField("details", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])


def _hourly_spec():
    from portico.sources.sinks import ColumnSpec

    return (
        ColumnSpec("event_date", T.DateType()),
        ColumnSpec("event_hour", T.IntegerType()),
        ColumnSpec("vehicle_type", T.StringType()),
        ColumnSpec("total_accesses", T.LongType(), 0),
        ColumnSpec("over_capacity_count", T.LongType(), 0),
        ColumnSpec("is_holiday", T.BooleanType(), False),
        ColumnSpec("is_vacation", T.BooleanType(), False),
        ColumnSpec("year", T.IntegerType()),
    )


# Declared hourly gold table: columns, types and defaults, plus audit stamps.
HOURLY_TABLE_SPEC = _hourly_spec()
HOURLY_TABLE_SCHEMA = T.StructType(
    [T.StructField(c.name, c.dtype, True) for c in HOURLY_TABLE_SPEC]
    + [T.StructField("created_at", T.TimestampNTZType()), T.StructField("updated_at", T.TimestampNTZType())]
)
