"""Gold roll-ups of silver: hourly, daily, per type, per time band; catalogue enrichment.

All are grouped aggregates with partial (map-side) aggregation, so a hot key is combined
before the shuffle.  The daily table is built from the hourly one, as stored layers are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portico.functions.cleanse import time_band, weekday_name
from portico.functions.numeric import mean, pct
from portico.schemas import BAND_COLUMNS, DAILY_COLUMNS, HOURLY_COLUMNS, HOURLY_KEY, TYPE_SUMMARY_COLUMNS


def _count_true(c: str):
    return F.count_if(F.col(c)).cast("long")


def gold_hourly(silver: DataFrame) -> DataFrame:
    """Valid entries per (date, hour, type, year); duplicate-marked rows count.

    Hours without entries are absent.  The year is the record's stated year, so one date,
    hour and type can appear under two years.
    """
    return (
        silver.filter(F.col("is_valid"))
        .groupBy(*HOURLY_KEY)
        .agg(
            F.count(F.lit(1)).alias("total_accesses"),
            _count_true("over_capacity").alias("over_capacity_count"),
            F.bool_or("is_holiday").alias("is_holiday"),
            F.bool_or("is_vacation").alias("is_vacation"),
        )
        .select(*HOURLY_COLUMNS)
    )


def daily_gate_counts(silver: DataFrame) -> DataFrame:
    """Valid entries per gate for each (date, type), as a gate -> count map.

    Counting per (date, type, gate) first keeps the map-building step to one small row per
    gate value present.
    """
    per_gate = (
        silver.filter(F.col("is_valid") & F.col("gate").isNotNull())
        .groupBy("event_date", "vehicle_type", "gate")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_gate.groupBy("event_date", "vehicle_type").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("gate", "n")))).alias("accesses_by_gate")
    )


def gold_daily(hourly: DataFrame, gate_counts: DataFrame) -> DataFrame:
    """One row per (date, type, year) of the hourly table.

    Mean per active hour is total / hourly rows (rounded half up); the peak hour is the
    hour with the most entries, the earliest on ties.
    """
    daily = hourly.groupBy("event_date", "vehicle_type", "year").agg(
        F.sum("total_accesses").cast("long").alias("total_accesses"),
        F.sum("over_capacity_count").cast("long").alias("over_capacity_events"),
        F.bool_or("is_holiday").alias("is_holiday"),
        F.bool_or("is_vacation").alias("is_vacation"),
        F.count(F.lit(1)).alias("_hours"),
        F.max(F.struct(F.col("total_accesses"), (-F.col("event_hour")).alias("neg_hour"))).alias("_peak"),
    )
    gates = gate_counts.select(
        F.col("event_date").alias("_gd"), F.col("vehicle_type").alias("_gt"), "accesses_by_gate"
    )
    joined = daily.join(
        gates,
        daily["event_date"].eqNullSafe(gates["_gd"]) & daily["vehicle_type"].eqNullSafe(gates["_gt"]),
        "left",
    )
    return joined.select(
        "event_date",
        "vehicle_type",
        "total_accesses",
        "accesses_by_gate",
        "over_capacity_events",
        "is_holiday",
        "is_vacation",
        weekday_name("event_date").alias("weekday"),
        "year",
        mean("total_accesses", "_hours").alias("avg_per_hour"),
        (-F.col("_peak.neg_hour")).cast("int").alias("peak_hour"),
        F.col("_peak.total_accesses").cast("long").alias("peak_value"),
    ).select(*DAILY_COLUMNS)


def type_summary_parts(silver: DataFrame) -> DataFrame:
    """Counts of every vehicle type per event year, from which the summary of all years is merged.

    A date lies in one year only, so distinct days of different years add up exactly.
    """
    return silver.groupBy("event_year", "vehicle_type").agg(
        F.count(F.lit(1)).alias("total_accesses"),
        _count_true("is_valid").alias("valid_accesses"),
        F.count_if(~F.col("is_valid")).cast("long").alias("invalid_accesses"),
        F.min("event_date").alias("first_access"),
        F.max("event_date").alias("last_access"),
        F.count_distinct("event_date").alias("active_days"),
        _count_true("has_sticker").alias("sticker_accesses"),
        _count_true("has_logbook").alias("logbook_accesses"),
        _count_true("is_holiday").alias("holiday_accesses"),
        _count_true("is_vacation").alias("vacation_accesses"),
        _count_true("over_capacity").alias("over_capacity_events"),
    )


def merge_type_summary(parts: DataFrame) -> DataFrame:
    """The summary per vehicle type from its parts per year."""
    added = [c for c in parts.columns if c not in ("event_year", "vehicle_type", "first_access", "last_access")]
    merged = parts.groupBy("vehicle_type").agg(
        F.min("first_access").alias("first_access"), F.max("last_access").alias("last_access"), *[F.sum(c).cast("long").alias(c) for c in added]
    )
    return merged.withColumn("valid_pct", pct("valid_accesses", "total_accesses")).select(*TYPE_SUMMARY_COLUMNS)


def gold_type_summary(silver: DataFrame) -> DataFrame:
    """Profile of every vehicle type over all silver rows, valid or not (NULL type included)."""
    return merge_type_summary(type_summary_parts(silver))


def hour_totals(hourly: DataFrame) -> DataFrame:
    """How many hourly rows of each event year have each total: an exact histogram that can be merged."""
    return hourly.groupBy(F.year("event_date").alias("event_year"), "total_accesses").agg(F.count(F.lit(1)).alias("hours"))


def gold_band_patterns(hourly: DataFrame) -> DataFrame:
    """Hourly counts rolled up by (time band, type, year), with mean entries per active day."""
    return (
        hourly.withColumn("time_band", time_band("event_hour"))
        .groupBy("time_band", "vehicle_type", "year")
        .agg(
            F.sum("total_accesses").cast("long").alias("total_accesses"),
            F.count_distinct("event_date").alias("_days"),
            F.sum("over_capacity_count").cast("long").alias("over_capacity_events"),
            F.bool_or("is_holiday").alias("is_holiday"),
            F.bool_or("is_vacation").alias("is_vacation"),
        )
        .withColumn("avg_per_day", mean("total_accesses", "_days"))
        .select(*BAND_COLUMNS)
    )


def catalog_enrich(summary: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach catalogue description, class and active flag; ``in_catalog`` for active matches.

    Codes are unique in the catalogue and compare exactly (case-sensitive); a NULL type
    matches nothing.  No broadcast is forced: adaptive execution broadcasts the catalogue
    when its measured size is small and keeps a shuffle join otherwise.
    """
    cat = catalog.select(
        "tipo_vehiculo",
        F.col("descripcion").alias("description"),
        F.col("categoria_general").alias("general_class"),
        F.col("es_activo").alias("is_active"),
    )
    joined = summary.join(cat, summary["vehicle_type"] == cat["tipo_vehiculo"], "left")
    return joined.select(
        "vehicle_type",
        "total_accesses",
        "description",
        "general_class",
        "is_active",
        (cat["tipo_vehiculo"].isNotNull() & F.coalesce(F.col("is_active"), F.lit(False))).alias("in_catalog"),
    )


# Standard vehicle codes the catalogue is seeded with: (code, description, general class).
CATALOG_SEED = (
    ("sedan", "Automóvil tipo sedán", "Ligero"),
    ("moto", "Motocicleta", "Motocicleta"),
    ("camioneta", "Camioneta pickup", "Ligero"),
    ("carga", "Vehículo de carga", "Pesado"),
    ("suv", "Sport Utility Vehicle", "Ligero"),
    ("minibus", "Minibús", "Pesado"),
    ("otro", "Otro tipo de vehículo", "Otro"),
)


def seed_catalog(spark, catalog, path: str):
    """Write the catalogue with every standard code it lacks added (active), existing rows kept.

    Codes compare exactly; rerunning adds nothing.  Returns the stored catalogue.
    """
    from portico.sources.sinks import insert_if_absent

    existing = catalog.select("tipo_vehiculo", "descripcion", "categoria_general", "es_activo")
    existing.write.mode("overwrite").parquet(path)
    seeds = spark.createDataFrame(
        [(code, desc, cls, True) for code, desc, cls in CATALOG_SEED],
        "tipo_vehiculo string, descripcion string, categoria_general string, es_activo boolean",
    )
    insert_if_absent(spark, seeds, path, ["tipo_vehiculo"])
    return spark.read.parquet(path)
