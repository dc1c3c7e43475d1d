"""Helpers shared by the corpus operators: staged tables and runs of sorted rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame

from portico.session import new_warehouse


def stage(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` once to the shared folder and read it back.

    Cuts the lineage, so nothing is computed twice and a lost executor costs no more than
    re-reading files.
    """
    path = new_warehouse(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def spread(units: DataFrame, *keys: str) -> DataFrame:
    """Deal small rows that each stand for much work over all cores.

    Adaptive execution joins partitions by their bytes and would put such rows into one
    task, unless their number is given.
    """
    return units.repartition(4 * units.sparkSession.sparkContext.defaultParallelism, *keys)


def open_uri(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """File system and path of a URI or plain path, for tasks that write files or read ranges of them."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return pa.fs.FileSystem.from_uri(uri)


def whole_runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut a sorted stream so that rows with equal (integer, non-null) keys stay together.

    Yields tables with the positions at which their runs start, the table's length last.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        starts = _run_starts(batch, keys)
        same_run = starts.size == 1 and (len(held) == 1 or _row(held[-2], keys, -1) == _row(batch, keys, 0))
        if same_run:
            continue
        cut = int(starts[-1])
        ready = pa.Table.from_batches(held[:-1] + [batch.slice(0, cut)]) if cut or len(held) > 1 else None
        held = [batch.slice(cut)]
        if ready is not None and ready.num_rows:
            yield _with_bounds(ready, keys)
    if held:
        yield _with_bounds(pa.Table.from_batches(held), keys)


def _row(batch: pa.RecordBatch, keys: Sequence[str], at: int) -> tuple:
    at = at % batch.num_rows
    return tuple(batch.column(k)[at].as_py() for k in keys)


def _run_starts(rows, keys: Sequence[str]) -> np.ndarray:
    new = np.ones(rows.num_rows, dtype=bool)
    new[1:] = False
    for k in keys:
        values = rows.column(k).to_numpy(zero_copy_only=False) if isinstance(rows, pa.RecordBatch) else rows.column(k).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _with_bounds(table: pa.Table, keys: Sequence[str]) -> tuple[pa.Table, np.ndarray]:
    table = table.combine_chunks()
    return table, np.append(_run_starts(table, keys), table.num_rows)
