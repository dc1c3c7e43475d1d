"""Who comes and when: gate balance, entries without repeats, calendar flags, returning plates.

All reports count valid silver records and aggregate before they shuffle, so a busy plate or
day is combined within each task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portico.functions.numeric import pct


def gate_hour_balance(silver: DataFrame) -> DataFrame:
    """Entries through each gate per date and hour, and the share of the busier gate.

    A jammed barrier shows as a gate without entries; the share is NULL when neither gate
    has any.
    """
    counts = silver.filter(F.col("is_valid")).groupBy("event_date", "event_hour").agg(
        F.count_if(F.col("gate") == 1).cast("long").alias("gate_1"),
        F.count_if(F.col("gate") == 2).cast("long").alias("gate_2"),
        F.count(F.lit(1)).alias("_all"),
    )
    both = F.col("gate_1") + F.col("gate_2")
    return counts.select(
        "event_date", "event_hour", "gate_1", "gate_2", (F.col("_all") - both).alias("other_gate"),
        pct(F.greatest("gate_1", "gate_2"), both).alias("busier_gate_pct"),
    )


def net_daily_entries(silver: DataFrame) -> DataFrame:
    """Records per date against distinct (plate, timestamp) pairs, which count an entry once."""
    entries = silver.filter(F.col("is_valid")).groupBy("event_date", "plate", "event_ts").agg(F.count(F.lit(1)).alias("n"))
    days = entries.groupBy("event_date").agg(
        F.sum("n").cast("long").alias("recorded_accesses"), F.count(F.lit(1)).alias("net_accesses")
    )
    repeats = F.col("recorded_accesses") - F.col("net_accesses")
    return days.withColumn("inflation_pct", pct(repeats, "net_accesses", precision=10))


def calendar_consensus(silver: DataFrame) -> DataFrame:
    """Whether more than half of a date's entries call it a holiday, or a vacation day."""
    days = silver.filter(F.col("is_valid")).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("is_holiday")).cast("long").alias("holiday_entries"),
        F.count_if(F.col("is_vacation")).cast("long").alias("vacation_entries"),
    )
    return days.select(
        "*",
        (2 * F.col("holiday_entries") > F.col("entries")).alias("is_holiday"),
        (2 * F.col("vacation_entries") > F.col("entries")).alias("is_vacation"),
    )


def monthly_plate_retention(silver: DataFrame) -> DataFrame:
    """Active, new, retained, returning and lapsed plates of each month that has an active one.

    A plate is reduced to one row per active month first, so its history stays short however
    often it enters.
    """
    active = silver.filter(F.col("is_valid")).select("plate", F.trunc("event_date", "month").alias("month")).distinct()
    history = Window.partitionBy("plate").orderBy("month")
    seen = active.select("month", F.lag("month").over(history).alias("before"), F.lead("month").over(history).alias("after"))
    following = F.add_months("month", 1)
    retained = F.col("before") == F.add_months("month", -1)
    kind = F.when(F.col("before").isNull(), "new").when(retained, "retained").otherwise("returning")
    # A plate that skips the month after an active one lapses in that month.
    lapsed = F.when(F.col("after").isNull() | (F.col("after") != following), F.struct(following.alias("month"), F.lit("lapsed").alias("kind")))
    events = seen.select(F.inline(F.array_compact(F.array(F.struct("month", kind.alias("kind")), lapsed))))
    count = lambda name: F.count_if(F.col("kind") == name).cast("long")
    return events.groupBy("month").agg(
        F.count_if(F.col("kind") != "lapsed").cast("long").alias("active_plates"),
        *[count(k).alias(f"{k}_plates") for k in ("new", "retained", "returning", "lapsed")],
    ).filter(F.col("active_plates") > 0)
