"""Lazy bronze -> silver -> gold plans over one raw-line DataFrame.

``Layers`` only composes DataFrames; nothing runs until a report or a writer acts on one.
Each report thus compiles to one plan from the raw scan, and Catalyst prunes what the
report does not read.  Marking duplicates takes a join that Catalyst cannot prune, so gold
and the reports that never look at the marks start from ``unmarked`` silver records.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portico.operators import conform as C
from portico.operators import gold as G
from portico.schemas import RAW_COLUMNS
from portico.sources.bronze import bronze_from_records, bronze_rows, row_lineage
from portico.sources.sinks import stored


def utc_now() -> datetime:
    """The run clock: current UTC time without a zone."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


class Layers:
    """Every layer of one load, derived from the raw lines (fields after the null-token scan).

    ``keep`` names raw columns carried into the conformed, silver and quarantine frames
    (e.g. ``("source_file",)`` for per-file audits).

    ``ids`` decides whether records get their stable ``bronze_id``.  Numbering identical
    lines costs a shuffle, so reports that never show or store the id turn it off and
    carry a NULL id instead; every count, total and mark is the same either way.

    ``stored_columns`` are written once to the shared folder where a job reads
    silver along many branches: each then starts from a narrow stored table instead of
    applying all rules again.  Such silver has these columns only and no duplicate marks.
    """

    def __init__(self, raw: DataFrame, loaded_at: datetime | None = None, keep=(), ids: bool = True,
                 stored_columns=()):
        self.raw = raw
        self.loaded_at = loaded_at or utc_now()
        self.keep = tuple(keep)
        self.ids = ids
        self.stored_columns = tuple(stored_columns)
        self.keep_extra = [c for c in self.keep if c not in RAW_COLUMNS]

    @cached_property
    def records(self) -> DataFrame:
        """Raw lines with their stable ``bronze_id`` (NULL when ids are off)."""
        if self.ids:
            return row_lineage(self.raw, keep_payload=True)
        return self.raw.select(F.lit(None).cast("long").alias("bronze_id"), *RAW_COLUMNS, *self.keep_extra)

    @cached_property
    def bronze(self) -> DataFrame:
        if self.ids:
            # Same id'd lines as the conformed records, so one plan numbers copies once.
            return bronze_from_records(self.records, self.loaded_at)
        return bronze_rows(self.raw, self.loaded_at, ids=False)

    @cached_property
    def conformed(self) -> DataFrame:
        """Every record conformed, before refused rows are split off."""
        return C.conform(self.records, keep=self.keep)

    @cached_property
    def silver(self) -> DataFrame:
        return C.silver_rows(self.conformed, keep=self.keep)

    @cached_property
    def unmarked(self) -> DataFrame:
        """The silver records with NULL duplicate marks, without the join that finds them."""
        rows = C.silver_rows(C.conform(self.records, keep=self.keep, marks=False), keep=self.keep)
        return stored(rows.select(*self.stored_columns), "silver-columns") if self.stored_columns else rows

    @cached_property
    def quarantine(self) -> DataFrame:
        return C.quarantine_rows(self.conformed, keep=self.keep)

    @cached_property
    def hourly(self) -> DataFrame:
        return G.gold_hourly(self.unmarked)

    @cached_property
    def gate_counts(self) -> DataFrame:
        return G.daily_gate_counts(self.unmarked)

    @cached_property
    def daily(self) -> DataFrame:
        return G.gold_daily(self.hourly, self.gate_counts)

    @cached_property
    def type_summary(self) -> DataFrame:
        return G.gold_type_summary(self.unmarked)

    @cached_property
    def band_patterns(self) -> DataFrame:
        return G.gold_band_patterns(self.hourly)
