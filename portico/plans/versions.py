"""Versions of the daily table, and what changed between two of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.schemas import DAILY_COLUMNS, DAILY_KEY
from portico.sources.sinks import Warehouse, full_refresh


def version_table(version: str) -> str:
    return f"gold_daily_{version}"


def save_version(daily: DataFrame, wh: Warehouse, version: str) -> None:
    """Store the daily table under a version name, beside all other versions."""
    full_refresh(daily.select(*DAILY_COLUMNS), wh.path(version_table(version)))


def read_version(spark: SparkSession, wh: Warehouse, version: str) -> DataFrame:
    return spark.read.parquet(wh.path(version_table(version)))


def version_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys that were added, removed or changed, with the entries of both versions.

    All daily columns are compared, NULL equal to NULL; the gate map counts as the set of
    its entries.
    """

    def side(daily: DataFrame, name: str) -> DataFrame:
        values = [F.array_sort(F.map_entries(c)).alias(c) if c == "accesses_by_gate" else F.col(c) for c in DAILY_COLUMNS if c not in DAILY_KEY]
        return daily.select(*[F.col(k).alias(f"{name}_{k}") for k in DAILY_KEY], F.struct(*values).alias(name))

    old, new = side(old, "old"), side(new, "new")
    same_key = [F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}")) for k in DAILY_KEY]
    both = old.join(new, same_key, "full_outer").filter(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(
        *[F.when(F.col("new").isNull(), F.col(f"old_{k}")).otherwise(F.col(f"new_{k}")).alias(k) for k in DAILY_KEY],
        change.alias("change"),
        F.col("old.total_accesses").alias("old_accesses"), F.col("new.total_accesses").alias("new_accesses"),
    )
