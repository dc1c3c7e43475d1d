"""Bronze layer: every raw line as a JSON payload with load metadata and a stable id.

Stable ids
----------
A line's ``bronze_id`` is a 64-bit hash of (source_file, JSON payload, occurrence), where
occurrence numbers identical lines of one file 1..c.  Copies are indistinguishable, so any
assignment of 1..c among them yields the same set of ids; the id therefore never depends
on partitioning, rerun or other files loaded alongside.

Equal lines are therefore counted, combined before the shuffle, and written out again as
often as they occur.  A line holding a third of the table crosses the network as one row
per task, and its copies are dealt over many tasks in parts of ``COPIES_AT_ONCE``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portico.functions.cleanse import digits_to_int, lenient_date, parse_date_lenient
from portico.functions.text import strip
from portico.schemas import RAW_FIELDS, YEAR_HEADER

COPIES_AT_ONCE = 1 << 16
# The date and time texts of a line without white space around them.
STRIPPED = ("_fecha", "_hora")


def raw_envelope(raw: DataFrame, fields=RAW_FIELDS) -> DataFrame:
    """Add ``raw_record``: the line's non-null fields as a JSON object keyed by CSV header."""
    payload = F.struct(*[F.col(c).alias(YEAR_HEADER if c == "anio" else c) for c in fields])
    return raw.withColumn("raw_record", F.to_json(payload, {"ignoreNullFields": "true"}))


def line_hashes() -> list:
    """Two independent 64-bit hashes that together stand for a line of a file."""
    return [
        F.xxhash64("source_file", "raw_record").alias("_fp1"),
        F.xxhash64(F.lit("line"), "source_file", "raw_record").alias("_fp2"),
    ]


def row_lineage(raw: DataFrame, keep_payload: bool = False, earlier: DataFrame | None = None,
                copies_at_once: int = COPIES_AT_ONCE) -> DataFrame:
    """Add a stable, unique ``bronze_id`` to every raw line (see the module docstring).

    ``raw`` holds the raw columns only.  ``earlier`` holds bronze rows stored before, for
    files that arrive in parts: copies of a line they hold are numbered on from theirs.
    """
    lines = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n")).withColumn("_before", F.lit(0).cast("long"))
    if earlier is not None:
        hashes = line_hashes()
        stored = earlier.select(*hashes).groupBy("_fp1", "_fp2").agg(F.count(F.lit(1)).alias("_stored"))
        lines = raw_envelope(lines).select("*", *hashes).join(stored, ["_fp1", "_fp2"], "left")
        lines = lines.select(*raw.columns, "_n", F.coalesce("_stored", F.lit(0)).cast("long").alias("_before"))
    out = raw_envelope(numbered_copies(lines, raw.columns, copies_at_once)).withColumn("bronze_id", line_id(F.col("_before") + F.col("_copy")))
    return out.select("bronze_id", *raw.columns, *(["raw_record"] if keep_payload else []))


def line_id(occurrence: Column) -> Column:
    """The id of a line (``source_file``, ``raw_record``) that occurs for this time in its file."""
    return F.xxhash64("source_file", "raw_record", occurrence.cast("long"))


def numbered_copies(lines: DataFrame, keys: Sequence[str], copies_at_once: int = COPIES_AT_ONCE) -> DataFrame:
    """Each counted line ``_n`` times, numbered from 1 by ``_copy``.

    Lines with more than ``copies_at_once`` copies are dealt in parts over all tasks.
    """
    few = lines.filter(F.col("_n") <= copies_at_once).withColumn("_copy", F.explode(F.expr("if(_n > 0, sequence(1L, _n), array())")))
    # Both branches read the same counted lines, shuffled once.
    many = lines.filter(F.col("_n") > copies_at_once).withColumn("_part", F.explode(F.expr(f"sequence(0L, (_n - 1) div {copies_at_once})")))
    copies = F.expr(f"sequence(_part * {copies_at_once} + 1, least(_n, (_part + 1) * {copies_at_once}))")
    return few.unionByName(many.repartition(F.xxhash64("_part", *keys)).withColumn("_copy", F.explode(copies)).drop("_part"))


def bronze_from_records(records: DataFrame, loaded_at) -> DataFrame:
    """Bronze rows from lines that already carry ``bronze_id`` and ``raw_record``."""
    return records.select(
        "bronze_id",
        F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"),
        "source_file",
        digits_to_int(strip("anio")).alias("year"),
        parse_date_lenient("fecha").alias("event_date"),
        "raw_record",
    )


def bronze_rows(raw: DataFrame, loaded_at, ids: bool = True, earlier: DataFrame | None = None,
                extra: Sequence[Column] = ()) -> DataFrame:
    """Bronze rows for raw lines: id, load time, file, lenient year and date, JSON payload.

    ``loaded_at`` is one run timestamp (a Python datetime or a Column), the same for all
    rows.  With ``ids=False`` the id is NULL, for counts and date ranges that do not need it.
    ``earlier`` is passed on to :func:`row_lineage`; ``extra`` columns are computed from the
    raw fields, or from their date and time as ``STRIPPED``, and follow the bronze columns.
    """
    if ids:
        with_ids = row_lineage(raw, keep_payload=True, earlier=earlier)
    else:
        with_ids = raw_envelope(raw).withColumn("bronze_id", F.lit(None).cast("long"))
    # Each text is stripped once and read by name: the generated code then stays small enough for the JVM to compile.
    stripped = with_ids.select("*", *[strip(c).alias(name) for c, name in zip(("fecha", "hora", "anio"), (*STRIPPED, "_anio"))])
    return stripped.select(
        "bronze_id",
        F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"),
        "source_file",
        digits_to_int("_anio").alias("year"),
        lenient_date(F.col("_fecha")).alias("event_date"),
        "raw_record",
        *extra,
    )


def new_bronze_rows(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows of ``candidates`` that the stored bronze does not hold yet.

    Rows are compared by id and by a second hash of their line, so a line whose id happens
    to equal another line's is still loaded.
    """
    line = line_hashes()[1]
    return candidates.withColumn("_fp2", line).join(
        existing.select("bronze_id", line), ["bronze_id", "_fp2"], "left_anti"
    ).select(*candidates.columns)
