"""Reports over the stored layers: traffic peaks, capacity, calendar patterns, quality.

Each report takes the layer it reads and returns a DataFrame.  Limits and thresholds are
parameters.  Every limited report sorts on its measures and then on the grain columns, so
the cut is deterministic; ``orderBy(...).limit(n)`` plans as a top-k
(``TakeOrderedAndProject``), which keeps only n rows per partition instead of sorting the
table.  Whole-table constants (a total, percentiles) are scalar subqueries: computed once
by a partially aggregated job and read as a literal, never cross-joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portico.functions.cleanse import DUPLICATE_MARK, weekday_number
from portico.functions.numeric import hundredths, mean, pct

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Labels of the reports, as the log's users read them.
LAYER_LABELS = (
    "BRONCE - Datos Raw",
    "PLATA - Datos Limpios",
    "ORO - Accesos por Hora",
    "ORO - Ocupación Diaria",
    "ORO - Resumen Tipo Vehículo",
)
ALERT_CRITICAL, ALERT_HIGH, ALERT_MEDIUM, ALERT_LOW = "CRÍTICO - SOBREPASADO", "ALTO", "MEDIO", "BAJO"
LEVEL_HIGH, LEVEL_MEDIUM, LEVEL_LOW = "Alto", "Medio", "Bajo"
HOLIDAY, NORMAL_DAY = "Descanso Oficial", "Día Normal"
VACATION, TERM = "Período Vacacional", "Período Lectivo"
NORMAL = "Normal"
TERM_NORMAL = "Período Lectivo Normal"
WITH_STICKER, WITHOUT_STICKER = "Con Engomado", "Sin Engomado"
WITH_LOGBOOK, WITHOUT_LOGBOOK = "Con Bitácora", "Sin Bitácora"
STATUS_CRITICAL, STATUS_OK = "CRÍTICO", "OK"
# Five-band split of the hour-of-day profile: (start, end, label); other hours are night.
PROFILE_BANDS = (
    (6, 9, "Matutina (6-9)"),
    (9, 12, "Mañana (9-12)"),
    (12, 15, "Mediodía (12-15)"),
    (15, 18, "Tarde (15-18)"),
)
PROFILE_NIGHT = "Nocturno"


def _sum_long(c):
    return F.sum(c).cast("long")


def _rows():
    return F.count(F.lit(1))


# --------------------------------------------------------------------------- views

def daily_consolidated(daily: DataFrame) -> DataFrame:
    """The daily table with a numeric weekday (Sunday 0), newest dates first, then type."""
    return daily.select(
        "event_date", "year", weekday_number("event_date").alias("weekday_num"), "weekday",
        "is_holiday", "is_vacation", "vehicle_type", "total_accesses", "over_capacity_events",
        "peak_hour", "peak_value", "avg_per_hour",
    ).orderBy(F.col("event_date").desc(), F.col("vehicle_type").asc_nulls_first(), "year")


def occupancy_thresholds(totals: DataFrame) -> DataFrame:
    """One row, ``p``: exact continuous p50 and p75 of hourly totals over all hourly rows.

    ``totals`` holds ``total_accesses`` and, where rows were counted before, their number
    ``hours``.  ``percentile`` keeps a value -> count map, so its state grows with the
    number of distinct totals, not with the rows.
    """
    often = F.col("hours") if "hours" in totals.columns else F.lit(1)
    return totals.agg(
        F.percentile(F.col("total_accesses"), F.array(F.lit(0.5), F.lit(0.75)), often).alias("p")
    )


def grade_hours(hourly: DataFrame, p50, p75) -> DataFrame:
    """Over-capacity hourly rows graded Alto (>= p75), Medio (>= p50) or Bajo."""
    level = (
        F.when(F.col("total_accesses") >= p75, F.lit(LEVEL_HIGH))
        .when(F.col("total_accesses") >= p50, F.lit(LEVEL_MEDIUM))
        .otherwise(F.lit(LEVEL_LOW))
    )
    return hourly.filter(F.col("over_capacity_count") > 0).select(
        "event_date", "event_hour", "vehicle_type", "total_accesses", "over_capacity_count",
        level.alias("occupancy_level"),
    )


def critical_hours(hourly: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Every over-capacity hour graded against exact percentiles of all hourly totals.

    A stored histogram of the totals (``hour_totals``) spares reading all hours for them.
    """
    p = occupancy_thresholds(hourly if totals is None else totals).scalar()
    return grade_hours(hourly, p[0], p[1]).orderBy(
        F.col("event_date").desc(), F.col("event_hour").asc(), "vehicle_type"
    )


# --------------------------------------------------------------------------- coverage

def layer_coverage(bronze: DataFrame, silver: DataFrame, hourly: DataFrame, daily: DataFrame,
                   summary: DataFrame) -> DataFrame:
    """Row count and date range of bronze, silver and each gold table."""
    def one(label, df, lo, hi):
        return df.agg(
            F.lit(label).alias("layer"), _rows().alias("total_records"),
            F.min(lo).alias("min_date"), F.max(hi).alias("max_date"),
        )

    parts = [
        one(LAYER_LABELS[0], bronze, "event_date", "event_date"),
        one(LAYER_LABELS[1], silver, "event_date", "event_date"),
        one(LAYER_LABELS[2], hourly, "event_date", "event_date"),
        one(LAYER_LABELS[3], daily, "event_date", "event_date"),
        one(LAYER_LABELS[4], summary, "first_access", "last_access"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def layer_counts(bronze: DataFrame, silver: DataFrame, hourly: DataFrame) -> DataFrame:
    """Row counts of bronze, silver and the hourly table, as a run's validation logs them."""
    parts = [
        bronze.agg(F.lit("bronce").alias("layer"), _rows().alias("total")),
        silver.agg(F.lit("plata").alias("layer"), _rows().alias("total")),
        hourly.agg(F.lit("oro_accesos_hora").alias("layer"), _rows().alias("total")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def bronze_load_check(bronze: DataFrame, expected) -> DataFrame:
    """Bronze row count against the expected count, with the load date (UTC)."""
    expected = F.lit(expected) if not hasattr(expected, "alias") else expected
    return bronze.agg(
        _rows().alias("bronze_rows"),
        F.min(F.to_date("loaded_at")).alias("load_date"),
    ).select(
        "bronze_rows",
        expected.cast("long").alias("expected_rows"),
        (F.col("bronze_rows") == expected.cast("long")).alias("matches"),
        "load_date",
    )


# --------------------------------------------------------------------------- validity

def validity_split(silver: DataFrame) -> DataFrame:
    """Records per validity value with their share of all silver rows; true first."""
    counts = silver.groupBy("is_valid").agg(_rows().alias("records"))
    everything = Window.partitionBy()  # over the two aggregated rows only
    return counts.select(
        "is_valid", "records", pct(F.col("records"), F.sum("records").over(everything)).alias("pct")
    ).orderBy(F.col("is_valid").desc_nulls_last())


def error_breakdown(silver: DataFrame) -> DataFrame:
    """Invalid records per exact list of validation errors, most frequent first."""
    return (
        silver.filter(~F.col("is_valid"))
        .groupBy("validation_errors")
        .agg(_rows().alias("records"))
        .orderBy(F.col("records").desc(), F.col("validation_errors").cast("string"))
    )


def duplicate_count(silver: DataFrame) -> DataFrame:
    """Records carrying the duplicate mark (records, not groups)."""
    return silver.agg(
        F.count_if(F.col("duplicate_marker") == DUPLICATE_MARK).cast("long").alias("total_duplicates")
    )


def validity_rate(silver: DataFrame) -> DataFrame:
    """One line: valid records, all records, and the valid share."""
    return silver.agg(
        F.count_if(F.col("is_valid")).cast("long").alias("valid"), _rows().alias("total")
    ).select("valid", "total", pct("valid", "total").alias("pct"))


def permit_validity(silver: DataFrame) -> DataFrame:
    """Validity per (permit sticker, logbook) status, largest groups first."""
    return (
        silver.groupBy("has_sticker", "has_logbook")
        .agg(_rows().alias("records"), F.count_if(F.col("is_valid")).cast("long").alias("valid_records"))
        .select(
            F.when(F.col("has_sticker"), F.lit(WITH_STICKER)).otherwise(F.lit(WITHOUT_STICKER)).alias("sticker_status"),
            F.when(F.col("has_logbook"), F.lit(WITH_LOGBOOK)).otherwise(F.lit(WITHOUT_LOGBOOK)).alias("logbook_status"),
            "records", "valid_records", pct("valid_records", "records").alias("valid_pct"),
        )
        .orderBy(F.col("records").desc(), "sticker_status", "logbook_status")
    )


def anomalies(silver: DataFrame, n: int = 20) -> DataFrame:
    """Latest records that are invalid or duplicate-marked (NULL timestamps first)."""
    return (
        silver.filter(~F.col("is_valid") | (F.col("duplicate_marker") == DUPLICATE_MARK))
        .orderBy(F.col("event_ts").desc_nulls_first(), "bronze_id")
        .limit(n)
        .select("event_ts", "plate", "vehicle_type", "validation_errors", "duplicate_marker")
    )


# --------------------------------------------------------------------------- hours

def hour_alerts(hourly: DataFrame, high: int = 50, medium: int = 30, n: int = 20) -> DataFrame:
    """Top hourly rows by over-capacity events then volume, with an alert level."""
    level = (
        F.when(F.col("over_capacity_count") > 0, F.lit(ALERT_CRITICAL))
        .when(F.col("total_accesses") > high, F.lit(ALERT_HIGH))
        .when(F.col("total_accesses") > medium, F.lit(ALERT_MEDIUM))
        .otherwise(F.lit(ALERT_LOW))
    )
    top = hourly.orderBy(
        F.col("over_capacity_count").desc(), F.col("total_accesses").desc(),
        "event_date", "event_hour", "vehicle_type", "year",
    )
    if n is not None:
        top = top.limit(n)
    return top.select(
        "event_date", "event_hour", "vehicle_type", "total_accesses", "over_capacity_count",
        level.alias("alert_level"),
    )


def peak_hours(hourly: DataFrame, n: int = 15) -> DataFrame:
    """(hour, type) combinations with the most over-capacity events and highest mean volume."""
    agg = hourly.groupBy("event_hour", "vehicle_type").agg(
        _rows().alias("rows_with_data"),
        _sum_long("total_accesses").alias("_sum"),
        F.max("total_accesses").alias("max_accesses"),
        _sum_long("over_capacity_count").alias("critical_events"),
    ).withColumn("avg_accesses", mean("_sum", "rows_with_data"))
    return (
        agg.orderBy(F.col("critical_events").desc(), F.col("avg_accesses").desc(), "event_hour", "vehicle_type")
        .limit(n)
        .select("event_hour", "vehicle_type", "rows_with_data", "avg_accesses", "max_accesses", "critical_events")
    )


def top_hours_status(hourly: DataFrame, n: int = 10) -> DataFrame:
    """Busiest hourly rows by events then volume, marked CRÍTICO or OK."""
    return (
        hourly.orderBy(
            F.col("over_capacity_count").desc(), F.col("total_accesses").desc(),
            "event_date", "event_hour", "vehicle_type", "year",
        )
        .limit(n)
        .select(
            "event_date", "event_hour", "vehicle_type", "total_accesses", "over_capacity_count",
            F.when(F.col("over_capacity_count") > 0, F.lit(STATUS_CRITICAL)).otherwise(F.lit(STATUS_OK)).alias("status"),
        )
    )


def top_exceeded_hours(hourly: DataFrame, n: int = 10) -> DataFrame:
    """Hourly rows with the most over-capacity events."""
    return (
        hourly.filter(F.col("over_capacity_count") > 0)
        .orderBy(F.col("over_capacity_count").desc(), "event_date", "event_hour", "vehicle_type", "year")
        .limit(n)
        .select("event_date", "event_hour", "vehicle_type", "total_accesses")
    )


def critical_hour_ranking(hourly: DataFrame, n: int = 10) -> DataFrame:
    """Hours of the day ranked by mean over-capacity events, with the types affected.

    The type list is bounded by the number of distinct type codes of valid records.
    """
    agg = hourly.filter(F.col("over_capacity_count") > 0).groupBy("event_hour").agg(
        _rows().alias("critical_rows"),
        _sum_long("over_capacity_count").alias("_sum"),
        F.array_join(F.array_sort(F.collect_set("vehicle_type")), ", ").alias("types_affected"),
    ).withColumn("avg_critical_events", mean("_sum", "critical_rows"))
    return (
        agg.orderBy(F.col("avg_critical_events").desc(), "event_hour")
        .limit(n)
        .select("event_hour", "critical_rows", "avg_critical_events", "types_affected")
    )


def recent_critical_hours(critical: DataFrame, n: int = 20) -> DataFrame:
    """The most recent graded over-capacity hours."""
    return (
        critical.orderBy(F.col("event_date").desc(), F.col("event_hour").desc(), "vehicle_type", "total_accesses")
        .limit(n)
        .select("event_date", "event_hour", "vehicle_type", "total_accesses", "over_capacity_count", "occupancy_level")
    )


def hourly_listing(hourly: DataFrame) -> DataFrame:
    """The hourly table in calendar order (year not shown)."""
    return hourly.orderBy("event_date", "event_hour", "vehicle_type", "year").select(
        "event_date", "event_hour", "vehicle_type", "total_accesses", "over_capacity_count",
        "is_holiday", "is_vacation",
    )


# --------------------------------------------------------------------------- days

def daily_listing(daily: DataFrame) -> DataFrame:
    """The daily table, newest dates first (year not shown)."""
    return daily.orderBy(F.col("event_date").desc(), "vehicle_type", "year").select(
        "event_date", "vehicle_type", "total_accesses", "over_capacity_events", "weekday",
        "avg_per_hour", "peak_hour", "peak_value",
    )


def daily_digest(consolidated: DataFrame, n: int = 30) -> DataFrame:
    """Latest daily rows with a day type: holiday first, then vacation, else normal."""
    day_type = (
        F.when(F.col("is_holiday"), F.lit(HOLIDAY))
        .when(F.col("is_vacation"), F.lit(VACATION))
        .otherwise(F.lit(NORMAL))
    )
    return (
        consolidated.orderBy(F.col("event_date").desc(), "vehicle_type", "year")
        .limit(n)
        .select(
            "event_date", "year", "weekday", "vehicle_type", "total_accesses",
            "over_capacity_events", "peak_hour", "peak_value", day_type.alias("day_type"),
        )
    )


def executive_daily(daily: DataFrame, n: int = 30) -> DataFrame:
    """One line per recent date: types seen, entries, largest peak, mean hourly rate, types over capacity.

    The mean hourly rate is the unweighted mean of the rows' stored (rounded) means,
    computed exactly in hundredths.
    """
    agg = daily.groupBy("event_date").agg(
        F.count_distinct("vehicle_type").alias("vehicle_types"),
        _sum_long("total_accesses").alias("total_accesses"),
        F.max("peak_value").alias("max_per_hour"),
        F.sum(hundredths("avg_per_hour")).alias("_h"),
        F.count("avg_per_hour").alias("_n"),
        F.count_if(F.col("over_capacity_events") > 0).cast("long").alias("types_over_capacity"),
    ).withColumn("avg_per_hour", mean("_h", F.col("_n") * 100))
    return (
        agg.orderBy(F.col("event_date").desc())
        .limit(n)
        .select("event_date", "vehicle_types", "total_accesses", "max_per_hour", "avg_per_hour", "types_over_capacity")
    )


def weekday_pattern(daily: DataFrame) -> DataFrame:
    """Daily volume and events per (weekday, type), Monday to Sunday, then busiest types."""
    agg = daily.filter(F.col("weekday").isNotNull()).groupBy("weekday", "vehicle_type").agg(
        _rows().alias("days"),
        _sum_long("total_accesses").alias("total_accesses"),
        _sum_long("over_capacity_events").alias("critical_events"),
    ).withColumn("avg_accesses", mean("total_accesses", "days"))
    order = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("weekday"))
    return agg.orderBy(order, F.col("total_accesses").desc(), "vehicle_type").select(
        "weekday", "vehicle_type", "days", "avg_accesses", "total_accesses", "critical_events"
    )


def _side_measures(cond):
    return [
        F.count_if(cond).cast("long"),
        F.sum(F.when(cond, F.col("total_accesses"))).cast("long"),
        F.sum(F.when(cond, F.col("over_capacity_events"))).cast("long"),
    ]


def holiday_comparison(daily: DataFrame) -> DataFrame:
    """Holidays against normal days; always two rows, an empty side with count 0 and NULLs.

    One global aggregate computes both sides at once; ``stack`` turns it into two rows.
    """
    h = F.col("is_holiday")
    hr, ht, he = _side_measures(h)
    nr, nt, ne = _side_measures(~h)
    one = daily.agg(
        hr.alias("hr"), ht.alias("ht"), he.alias("he"), nr.alias("nr"), nt.alias("nt"), ne.alias("ne")
    )
    two = one.select(F.expr(
        f"stack(2, '{HOLIDAY}', hr, ht, he, '{NORMAL_DAY}', nr, nt, ne) "
        "as (day_type, records, total_accesses, critical_events)"
    ))
    return two.select(
        "day_type", "records", mean("total_accesses", "records").alias("avg_accesses"),
        "total_accesses", "critical_events",
    )


def vacation_comparison(daily: DataFrame) -> DataFrame:
    """Vacation periods against term time; only groups that occur."""
    return (
        daily.groupBy("is_vacation")
        .agg(
            _rows().alias("records"),
            _sum_long("total_accesses").alias("total_accesses"),
            _sum_long("over_capacity_events").alias("critical_events"),
        )
        .select(
            F.when(F.col("is_vacation"), F.lit(VACATION)).otherwise(F.lit(TERM)).alias("period"),
            "records", mean("total_accesses", "records").alias("avg_accesses"),
            "total_accesses", "critical_events",
        )
    )


def annual_trend(daily: DataFrame) -> DataFrame:
    """Yearly volume, active days and events per vehicle type; newest year first."""
    return (
        daily.groupBy("year", "vehicle_type")
        .agg(
            F.count_distinct("event_date").alias("unique_days"),
            _sum_long("total_accesses").alias("total_accesses"),
            _rows().alias("_rows"),
            _sum_long("over_capacity_events").alias("critical_events"),
        )
        .withColumn("avg_per_day", mean("total_accesses", "_rows"))
        .orderBy(F.col("year").desc_nulls_last(), F.col("total_accesses").desc(), "vehicle_type")
        .select("year", "vehicle_type", "unique_days", "total_accesses", "avg_per_day", "critical_events")
    )


def expansion_need(daily: DataFrame) -> DataFrame:
    """Over-capacity pressure per calendar period (vacation, holiday or normal term)."""
    period = (
        F.when(F.col("is_vacation"), F.lit(VACATION))
        .when(F.col("is_holiday"), F.lit(HOLIDAY))
        .otherwise(F.lit(TERM_NORMAL))
    )
    return (
        daily.groupBy("is_holiday", "is_vacation")
        .agg(
            _sum_long("total_accesses").alias("total_accesses"),
            _sum_long("over_capacity_events").alias("critical_events"),
        )
        .select(
            period.alias("period"), "total_accesses", "critical_events",
            pct("critical_events", "total_accesses").alias("critical_pct"),
        )
        .orderBy(F.col("critical_events").desc(), "period", "total_accesses")
    )


# --------------------------------------------------------------------------- types

def type_profile(summary: DataFrame) -> DataFrame:
    """The type summary with entries per active day and the over-capacity share."""
    return summary.select(
        "vehicle_type", "total_accesses", "valid_accesses", "invalid_accesses", "valid_pct",
        "first_access", "last_access", "active_days",
        mean("total_accesses", "active_days").alias("avg_per_day"),
        "sticker_accesses", "logbook_accesses", "holiday_accesses", "vacation_accesses",
        "over_capacity_events",
        pct("over_capacity_events", "total_accesses").alias("critical_pct"),
    ).orderBy(F.col("total_accesses").desc(), F.col("vehicle_type").asc_nulls_first())


def type_over_capacity(summary: DataFrame) -> DataFrame:
    """Types with over-capacity events: share of critical entries and of sticker entries."""
    return (
        summary.filter(F.col("over_capacity_events") > 0)
        .select(
            "vehicle_type", "over_capacity_events", "total_accesses",
            pct("over_capacity_events", "total_accesses").alias("critical_pct"),
            pct("sticker_accesses", "total_accesses").alias("sticker_pct"),
        )
        .orderBy(F.col("over_capacity_events").desc(), F.col("vehicle_type").asc_nulls_first())
    )


def problem_types(summary: DataFrame) -> DataFrame:
    """Types with over-capacity events and those events as a share of their entries."""
    return (
        summary.filter(F.col("over_capacity_events") > 0)
        .select(
            "vehicle_type", "over_capacity_events",
            pct("over_capacity_events", "total_accesses").alias("critical_pct"),
        )
        .orderBy(F.col("over_capacity_events").desc(), F.col("vehicle_type").asc_nulls_first())
    )


# Column subsets of the type overview: the headline view, a validity view, a calendar view.
OVERVIEW_HEADLINE = (
    "vehicle_type", "total_accesses", "valid_accesses", "valid_pct", "first_access",
    "last_access", "active_days", "over_capacity_events",
)
OVERVIEW_VALIDITY = ("vehicle_type", "total_accesses", "valid_accesses", "invalid_accesses", "valid_pct")
OVERVIEW_CALENDAR = ("vehicle_type", "total_accesses", "holiday_accesses", "vacation_accesses", "over_capacity_events")


def type_overview(summary: DataFrame, cols=OVERVIEW_HEADLINE) -> DataFrame:
    """Chosen columns of the type summary (headline by default), largest types first."""
    return summary.select(*cols).orderBy(F.col("total_accesses").desc(), F.col("vehicle_type").asc_nulls_first())


# --------------------------------------------------------------------------- silver profiles

def gate_distribution(silver: DataFrame) -> DataFrame:
    """Valid entries per gate: operating days, mean entry hour and share of all gated rows.

    The share's divisor counts every silver row with a gate, valid or not, so shares need
    not add to 100.  One aggregate per gate computes both; the divisor is summed over the
    aggregated rows.
    """
    valid = F.col("is_valid")
    agg = silver.filter(F.col("gate").isNotNull()).groupBy("gate").agg(
        F.count_if(valid).cast("long").alias("total_accesses"),
        F.count_distinct(F.when(valid, F.to_date("event_ts"))).alias("operating_days"),
        F.sum(F.when(valid, F.hour("event_ts"))).cast("long").alias("_hours"),
        _rows().alias("_all"),
    )
    everything = Window.partitionBy()  # over one aggregated row per gate value
    return (
        agg.select(
            "gate", "total_accesses", "operating_days",
            mean("_hours", "total_accesses", scale=1, precision=4).alias("avg_hour"),
            pct("total_accesses", F.sum("_all").over(everything)).alias("pct"),
        )
        .filter(F.col("total_accesses") > 0)
        .orderBy(F.col("total_accesses").desc(), "gate")
    )


def top_plates(silver: DataFrame, n: int = 10) -> DataFrame:
    """Plates with the most valid entries, their active days, first/last entry and type.

    Counts and dates cover valid rows; the type is that of the plate's earliest row, valid
    or not.  Rows are first combined per plate, type and day, which needs no sort, so only
    a plate's days are left for the aggregate that does.
    """
    valid = F.col("is_valid")
    days = silver.groupBy("plate", "vehicle_type", F.to_date("event_ts").alias("_day")).agg(
        F.count_if(valid).alias("_n"),
        F.min(F.when(valid, F.col("event_ts"))).alias("_from"),
        F.max(F.when(valid, F.col("event_ts"))).alias("_to"),
        F.min("event_ts").alias("event_ts"),
    )
    agg = days.groupBy("plate").agg(
        F.sum("_n").cast("long").alias("total_accesses"),
        F.count_distinct(F.when(F.col("_n") > 0, F.col("_day"))).alias("unique_days"),
        F.min("_from").alias("first_access"),
        F.max("_to").alias("last_access"),
        F.min(F.struct("event_ts", "vehicle_type")).alias("_first"),
    )
    return (
        agg.filter(F.col("total_accesses") > 0)
        .orderBy(F.col("total_accesses").desc(), "plate")
        .limit(n)
        .select(
            "plate", "total_accesses", "unique_days", "first_access", "last_access",
            F.col("_first.vehicle_type").alias("vehicle_type"),
        )
    )


def off_hours_access(silver: DataFrame, first: int = 5, last: int = 22, n: int = 20) -> DataFrame:
    """Valid entries outside hours first..last, per (date, hour, plate, type)."""
    h = F.hour("event_ts")
    return (
        silver.filter(F.col("is_valid") & ~h.between(first, last))
        .groupBy(F.to_date("event_ts").alias("event_date"), h.alias("event_hour"), "plate", "vehicle_type")
        .agg(_rows().alias("accesses"))
        .orderBy(F.col("event_date").desc(), F.col("event_hour").asc(), "plate", "vehicle_type")
        .limit(n)
    )


def hour_band_profile(silver: DataFrame, bands=PROFILE_BANDS, other=PROFILE_NIGHT) -> DataFrame:
    """Valid entries per hour of day with a five-band label and active days per hour."""
    h = F.col("event_hour")
    band = None
    for a, b, label in bands:
        cond = (h >= a) & (h < b)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    band = band.otherwise(F.lit(other))
    return (
        silver.filter(F.col("is_valid"))
        .groupBy(F.hour("event_ts").alias("event_hour"))
        .agg(_rows().alias("total_accesses"), F.count_distinct(F.to_date("event_ts")).alias("unique_days"))
        .select("event_hour", band.alias("band"), "total_accesses", "unique_days")
        .orderBy("event_hour")
    )
