"""Writing layers: Parquet tables under a warehouse folder, replace, append-if-absent, upsert.

Parquet has no MERGE or transactions, so writers follow two rules: a job never overwrites
a folder it is reading (a merge is written to a new folder and returned from there), and
one writer at a time owns a table.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portico.session import new_warehouse


def _file_system(spark: SparkSession, path: str):
    """Hadoop file system and path object of ``path`` (any supported scheme)."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    fs, jpath = _file_system(spark, path)
    return bool(fs.exists(jpath))


@contextmanager
def staged(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` written once to the shared folder, for several writes that read it.

    Cuts the lineage, and each write reads only the columns it needs.  The files are
    deleted at the end of the block, so nothing lazy may leave it.
    """
    path = new_warehouse(df.sparkSession, label)
    df.write.parquet(path)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        fs, jpath = _file_system(df.sparkSession, path)
        fs.delete(jpath, True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder, for a lazy plan that reads it many times.

    Unlike the files of :func:`staged`, these stay.
    """
    path = new_warehouse(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def side_by_side(spark: SparkSession, writes: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent writes at the same time and return their results by name.

    Small stages of one write fill the cores that another leaves idle.  Each runs in the
    scheduler pool of its name, which shares executors evenly where the session schedules
    fairly.  All writes are waited for; then the first failure, if any, is raised.
    """
    def run(name: str, write: Callable[[], object]) -> object:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", name)
        return write()

    with ThreadPoolExecutor(max(1, len(writes))) as threads:
        running = {name: threads.submit(inheritable_thread_target(spark)(run), name, write) for name, write in writes.items()}
    return {name: write.result() for name, write in running.items()}


@dataclass(frozen=True)
class Warehouse:
    """A folder of Parquet tables, one sub-folder per table."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def exists(self, spark: SparkSession, name: str) -> bool:
        return path_exists(spark, self.path(name))

    def read(self, spark: SparkSession, name: str) -> DataFrame | None:
        """The stored table, or None when it is absent or holds no data files yet."""
        if not self.exists(spark, name):
            return None
        try:
            return spark.read.parquet(self.path(name))
        except AnalysisException:
            return None


def stored_rows(spark: SparkSession, path: str) -> int:
    """Rows a Parquet table holds (answered from file footers); 0 when it does not exist."""
    if not path_exists(spark, path):
        return 0
    try:
        return spark.read.parquet(path).count()
    except AnalysisException:
        return 0


def write_counted(df: DataFrame, path: str, mode: str, partition_by=None) -> int:
    """Write ``df`` and return how many rows the write added.

    The count comes from the stored files (one writer per table is assumed), not from a
    second evaluation of ``df``.
    """
    spark = df.sparkSession
    before = stored_rows(spark, path) if mode == "append" else 0
    writer = df.write.mode(mode)
    if mode == "overwrite":
        # A full replace: partitions absent from ``df`` must disappear too.
        writer = writer.option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return stored_rows(spark, path) - before


def full_refresh(df: DataFrame, path: str, partition_by=None) -> int:
    """Replace a table with ``df``; returns the rows written."""
    return write_counted(df, path, "overwrite", partition_by)


def touched_values(df: DataFrame, col: str) -> list:
    """Distinct values of a low-cardinality column (e.g. an event year), read back as a list."""
    return [r[0] for r in df.select(col).distinct().collect()]


def replace_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Overwrite only the partitions ``df`` holds; other partitions stay untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def insert_if_absent(spark: SparkSession, source: DataFrame, path: str, keys, partition_by=None) -> int:
    """Append the rows of ``source`` whose keys the table does not hold yet (ON CONFLICT DO NOTHING).

    ``source`` must hold one row per key.  Returns the rows appended.
    """
    keys = list(keys)
    if path_exists(spark, path):
        existing = spark.read.parquet(path).select(*keys)
        cond = [source[k].eqNullSafe(existing[k]) for k in keys]
        source = source.join(existing, cond, "left_anti")
    return write_counted(source, path, "append", partition_by)


def upsert_table(spark: SparkSession, source: DataFrame, path: str, keys, run_ts, stamp_col: str = "updated_at") -> int:
    """Merge ``source`` into the table at ``path`` (see :func:`upsert`) and store the result.

    The merge is checkpointed to the shared folder before the table is replaced, so the
    write never reads the files it overwrites.  Returns the rows stored.
    """
    if path_exists(spark, path):
        merged = upsert(spark.read.parquet(path), source, keys, run_ts, stamp_col=stamp_col)
        merged = merged.checkpoint(eager=True)
    else:
        reject_duplicate_keys(source, keys)
        merged = source.withColumn(stamp_col, F.lit(run_ts).cast("timestamp_ntz"))
    return write_counted(merged, path, "overwrite")


class DuplicateKeyError(ValueError):
    """A merge source holds some key more than once."""


def reject_duplicate_keys(source: DataFrame, keys) -> None:
    """Raise when any key appears twice in ``source`` (a grouped count; one row comes back)."""
    clash = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").limit(1).collect()
    if clash:
        raise DuplicateKeyError(f"merge source holds key {clash[0].asDict()} more than once")


def upsert(target: DataFrame, source: DataFrame, keys, run_ts, update_cols=None, stamp_col: str = "updated_at") -> DataFrame:
    """Merge ``source`` into ``target`` by ``keys``: new keys are inserted, matching keys take
    the source's values for ``update_cols`` (default: every non-key column), NULLs included.

    Replaced and inserted rows get ``stamp_col`` = ``run_ts``; untouched rows keep theirs
    (NULL when the target had none).  Keys match null-safely.  Raises
    :class:`DuplicateKeyError` when the source repeats a key.
    """
    keys = list(keys)
    reject_duplicate_keys(source, keys)
    values = [c for c in source.columns if c not in keys and c != stamp_col]
    update_cols = list(update_cols) if update_cols is not None else values
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in target.columns])
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in source.columns], F.lit(True).alias("_hit"))
    cond = None
    for k in keys:
        c = F.col(f"_t_{k}").eqNullSafe(F.col(f"_s_{k}"))
        cond = c if cond is None else cond & c
    merged = t.join(s, cond, "full_outer")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    has_t = f"_t_{stamp_col}" in t.columns
    out = []
    for k in keys:
        out.append(F.when(hit, F.col(f"_s_{k}")).otherwise(F.col(f"_t_{k}")).alias(k))
    for c in values:
        if c in update_cols or f"_t_{c}" not in t.columns:
            expr = F.when(hit, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}"))
        else:
            expr = F.coalesce(F.col(f"_t_{c}"), F.col(f"_s_{c}"))
        out.append(expr.alias(c))
    stamp = F.lit(run_ts).cast("timestamp_ntz")
    out.append(F.when(hit, stamp).otherwise(F.col(f"_t_{stamp_col}") if has_t else F.lit(None).cast("timestamp_ntz")).alias(stamp_col))
    return merged.select(*out)


@dataclass(frozen=True)
class ColumnSpec:
    """One declared column: name, Spark type, default for missing or NULL values."""

    name: str
    dtype: T.DataType
    default: object = None
    nullable: bool = True


def table_shape(df: DataFrame, spec, run_ts=None, audit=("created_at", "updated_at")) -> DataFrame:
    """Shape a frame to a declared table: declared column order and types, defaults for
    missing or NULL values, and audit stamps set to ``run_ts``.  Extra columns are dropped.
    """
    cols = []
    for c in spec:
        base = F.col(c.name) if c.name in df.columns else F.lit(None)
        value = base.cast(c.dtype)
        if c.default is not None:
            value = F.coalesce(value, F.lit(c.default).cast(c.dtype))
        cols.append(value.alias(c.name))
    stamp = F.lit(run_ts).cast("timestamp_ntz") if run_ts is not None else F.localtimestamp()
    for a in audit:
        if a not in [c.name for c in spec]:
            cols.append(stamp.alias(a))
    return df.select(*cols)


def create_table_if_absent(spark: SparkSession, name: str, path: str, schema: T.StructType, partition_by=None) -> bool:
    """Register a Parquet table at ``path`` in the session catalogue unless it exists.

    An absent folder first receives an empty table of ``schema``.  Returns True when the
    table was created.
    """
    if spark.catalog.tableExists(name):
        return False
    if not path_exists(spark, path):
        writer = spark.createDataFrame([], schema).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    spark.catalog.createTable(name, path=path, source="parquet")
    return True
