"""Figures for planning the car park: demand over time, presence, vehicles and gaps in the log.

All but ``delivery_gaps`` count valid silver records.  Each reduces records to counts before
it sorts or compares anything, so a busy plate or day never gathers in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portico.functions.cleanse import parse_date
from portico.functions.numeric import mean, pct, ratio
from portico.operators.quality import file_month_start
from portico.operators.traffic import calendar_consensus

CUBE = ("event_year", "month", "vehicle_type", "time_band")


def change_pct(now: Column, before: Column) -> Column:
    """100 * (now - before) / before to 2 decimals, halves away from zero; NULL when ``before`` is 0 or NULL."""
    size = ratio(F.abs(now - before), before, factor=100)
    return F.when(now < before, -size).otherwise(size)


def demand_series(silver: DataFrame) -> DataFrame:
    """Daily entries per vehicle type without gaps, their seven-day mean and its change on the year before.

    The weeks compared lie 364 days apart, so that weekdays match.
    """
    days = silver.filter(F.col("is_valid")).groupBy("vehicle_type", "event_date").agg(F.count(F.lit(1)).alias("accesses"))
    span = days.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    dates = F.explode(F.sequence(span.select("first").scalar(), span.select("last").scalar(), F.expr("interval 1 day")))
    series = days.select("vehicle_type").distinct().select("vehicle_type", dates.alias("event_date")).join(days, ["vehicle_type", "event_date"], "left")
    series = series.withColumn("accesses", F.coalesce("accesses", F.lit(0)))
    in_order = Window.partitionBy("vehicle_type").orderBy("event_date")  # a row for each day
    week = in_order.rowsBetween(-6, 0)
    series = series.withColumn("week", F.when(F.count(F.lit(1)).over(week) == 7, F.sum("accesses").over(week)))
    series = series.withColumn("year_before", F.lag("week", 364).over(in_order))
    return series.select(F.col("event_date").alias("series_date"), "vehicle_type", "accesses", mean("week", F.lit(7)).alias("mean_7_days"),
                         change_pct(F.col("week"), F.col("year_before")).alias("year_change_pct"))


def usage_cube(silver: DataFrame) -> DataFrame:
    """Entries, distinct vehicles and active days at all 16 levels of year, month, type and time band.

    NULL in a dimension stands for all its values.  Vehicles and days are reduced to one row
    per cell of the full split before the levels multiply them.
    """
    rows = silver.filter(F.col("is_valid")).withColumn("month", F.month("event_date"))
    plates = rows.groupBy(*CUBE, "plate").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("over_capacity")).alias("over"))
    usage = plates.cube(*CUBE).agg(F.sum("n").cast("long").alias("accesses"), F.count_distinct("plate").alias("vehicles"), F.sum("over").cast("long").alias("over_capacity_events"))
    days = rows.select(*CUBE, "event_date").distinct().cube(*CUBE).agg(F.count_distinct("event_date").alias("active_days"))
    days = days.select(*(F.col(c).alias(f"_{c}") for c in CUBE), "active_days")
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CUBE))
    return usage.join(days, same).select(*CUBE, "accesses", "vehicles", "active_days", "over_capacity_events")


def vehicle_register(silver: DataFrame) -> DataFrame:
    """One row per vehicle across the spellings of its plate, with its usual type and permit use.

    Only letters and digits tell plates apart.  One pass counts each vehicle's entries by
    plate, by type and by day; all figures come from these counts.
    """
    rows = silver.filter(F.col("is_valid")).withColumn("vehicle_id", F.regexp_replace("plate", r"[^\p{L}\p{Nd}]", ""))
    split = ("plate", "vehicle_type", "event_date")
    counts = rows.groupingSets([["vehicle_id", c] for c in split], "vehicle_id", *split).agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in split], F.count(F.lit(1)).alias("n"), F.count_if(F.col("has_sticker")).alias("stickers"),
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))

    def usual(column: str) -> Column:
        return F.min_by(column, F.when(F.col(f"by_{column}"), F.struct(-F.col("n"), column))).alias(column)

    register = counts.groupBy("vehicle_id").agg(
        usual("plate"), F.count_if("by_plate").alias("spellings"), usual("vehicle_type"), F.count_if("by_vehicle_type").alias("types_seen"),
        F.sum(F.when(F.col("by_event_date"), F.col("n"))).alias("accesses"), F.count("event_date").alias("active_days"),
        F.sum(F.when(F.col("by_event_date"), F.col("stickers"))).alias("_stickers"), F.min("first").alias("first_access"), F.max("last").alias("last_access"))
    return register.select("vehicle_id", "plate", "spellings", "vehicle_type", "types_seen", "accesses", "active_days",
                           pct("_stickers", "accesses").alias("sticker_pct"), "first_access", "last_access")


def peak_occupancy(silver: DataFrame, stay_hours: int = 4) -> DataFrame:
    """The most vehicles inside at one moment of each day, if every entry stays for ``stay_hours``.

    A plate counts once however many of its stays overlap: each stay ends when the plate
    enters again.
    """
    valid = silver.filter(F.col("is_valid"))
    entries = valid.select("plate", "event_date", "event_ts").distinct()
    # The next entry is on the same day or the first of the plate's next day, so no window holds more than a day or a row per day.
    firsts = entries.groupBy("plate", "event_date").agg(F.min("event_ts").alias("first"))
    firsts = firsts.withColumn("next_day", F.lead("first").over(Window.partitionBy("plate").orderBy("event_date"))).drop("first")
    following = F.lead("event_ts").over(Window.partitionBy("plate", "event_date").orderBy("event_ts"))
    stays = entries.withColumn("again", following).join(firsts, ["plate", "event_date"])
    until = F.least(F.col("event_ts") + F.expr(f"interval {stay_hours} hours"), F.coalesce("again", "next_day"))
    stays = stays.select(F.col("event_ts").alias("start"), until.alias("end"))
    # Stays are cut at midnight.
    day = F.explode(F.sequence(F.to_date("start"), F.to_date(F.col("end") - F.expr("interval 1 microsecond"))))
    cut = stays.select("start", "end", day.alias("event_date")).withColumn("midnight", F.col("event_date").cast("timestamp_ntz"))
    moves = F.inline(F.array(F.struct(F.greatest("start", "midnight").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))
    moments = cut.select("event_date", moves).where("to_date(at) = event_date").groupBy("event_date", "at").agg(F.sum("change").alias("change"))
    inside = moments.withColumn("inside", F.sum("change").over(Window.partitionBy("event_date").orderBy("at")))  # at most a row for each second
    peaks = inside.groupBy("event_date").agg(F.max("inside").cast("long").alias("peak_vehicles"), F.min_by("at", F.struct(-F.col("inside"), "at")).alias("peak_at"))
    return valid.groupBy("event_date").agg(F.count(F.lit(1)).alias("accesses")).join(peaks, "event_date")


def insight_report(silver: DataFrame, top_plates: int = 10) -> DataFrame:
    """Answers per year: hourly load, busiest hour, main type, weekend and holiday effect, sticker share, frequent plates."""
    rows = silver.filter(F.col("is_valid"))
    hours = rows.groupBy("event_year", "event_date", "event_hour").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("has_sticker")).alias("stickers"))
    years = hours.groupBy("event_year").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("hours"), F.sum("stickers").alias("stickers"))

    def most(column: str) -> DataFrame:
        source = hours if column == "event_hour" else rows.withColumn("n", F.lit(1))
        counts = source.groupBy("event_year", column).agg(F.sum("n").alias("n"))
        return counts.groupBy("event_year").agg(F.min_by(F.struct(column, F.col("n").alias(f"{column}_n")), F.struct(-F.col("n"), column)).alias("most")).select("event_year", "most.*")

    days = hours.groupBy("event_year", "event_date").agg(F.sum("n").alias("n")).join(calendar_consensus(rows).select("event_date", "is_holiday"), "event_date")

    def effect(special: Column) -> Column:
        """Change of the mean day, from sums and numbers of both kinds of days."""
        total = lambda kind: F.sum(F.when(kind, F.col("n")))
        return change_pct(total(special) * F.count_if(~special), total(~special) * F.count_if(special))

    effects = days.groupBy("event_year").agg(effect(F.weekday("event_date") >= 5).alias("weekend_change_pct"), effect(F.col("is_holiday")).alias("holiday_change_pct"))
    plates = rows.groupBy("event_year", "plate").agg(F.count(F.lit(1)).alias("n"))
    ranked = plates.withColumn("rank", F.row_number().over(Window.partitionBy("event_year").orderBy(F.desc("n")))).where(F.col("rank") <= top_plates)
    frequent = ranked.groupBy("event_year").agg(F.sum("n").alias("frequent"))
    joined = reduce(lambda a, b: a.join(b, "event_year"), (years, most("event_hour"), most("vehicle_type"), effects, frequent))
    return joined.select("event_year", mean("n", "hours").alias("avg_per_hour"), F.col("event_hour").alias("busiest_hour"), F.col("vehicle_type").alias("top_type"),
                         pct("vehicle_type_n", "n").alias("top_type_pct"), "weekend_change_pct", "holiday_change_pct",
                         pct("stickers", "n").alias("sticker_pct"), pct("frequent", "n").alias("top_plates_pct"))


def delivery_gaps(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Months that a gate terminal never delivered, and days on which it recorded nothing.

    Terminal and month come from the file names; names without either are left out.  Every
    terminal has a row for each month from the earliest to the latest of any.  Late lines
    count for the day they are dated.
    """
    named = lambda rows: rows.select("*", F.nullif(F.get(F.split("source_file", "_"), F.lit(1)), F.lit("")).alias("terminal"),
                                     file_month_start(F.col("source_file")).alias("month")).where("terminal is not null and month is not null")
    sent = named(deliveries).groupBy("terminal", "month").agg(F.count(F.lit(1)).alias("deliveries"), F.min("delivered_at").cast("timestamp_ntz").alias("first_delivered_at"))
    days = named(raw.select("source_file", parse_date("fecha").alias("day"))).groupBy("terminal", "month", "day").agg(F.count(F.lit(1)).alias("n"))
    lines = days.groupBy("terminal", "month").agg(F.sum("n").cast("long").alias("lines"))
    recorded = days.where("day is not null").select("terminal", F.trunc("day", "month").alias("month"), "day").distinct().groupBy("terminal", "month").agg(F.count(F.lit(1)).alias("days"))
    known = sent.select("terminal", "month").union(lines.select("terminal", "month"))
    span = known.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = F.explode(F.sequence(span.select("first").scalar(), span.select("last").scalar(), F.expr("interval 1 month")))
    grid = known.select("terminal").distinct().select("terminal", months.alias("month"))
    joined = reduce(lambda a, b: a.join(b, ["terminal", "month"], "left"), (grid, sent, lines, recorded))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return joined.select("terminal", "month", count("deliveries").alias("deliveries"), "first_delivered_at", count("lines").alias("lines"),
                         (F.dayofmonth(F.last_day("month")) - count("days")).cast("long").alias("silent_days"))
