"""Find links between members of the same bucket without emitting the pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portico.llm.frames import stage, whole_runs

# Pairs (as positions) of a run of rows that are linked; the second argument marks the rows' halves.
Linker = Callable[[pa.Table, np.ndarray | None], tuple[np.ndarray, np.ndarray]]

WHOLE = 2  # value of ``half`` where a unit's rows are all compared with each other


def bucket_links(members: DataFrame, link: Linker, block_rows: int = 2048) -> DataFrame:
    """Compare all rows of each bucket; return each row's linked weight and a smaller reachable node.

    ``members`` has ``bucket`` (long), ``node`` (long), ``weight`` (long) and whatever
    ``link`` reads.  Buckets over ``block_rows`` are dealt into blocks, and each pair of
    blocks is a unit of work of its own, so no bucket has to fit one task.  A unit returns
    at most one row per member: ``node``, ``links`` (weights of linked members) and
    ``low`` (the smallest node of its linked group within the unit).
    """
    large = members.groupBy("bucket").count().where(F.col("count") > block_rows)
    large = stage(large.select("bucket", F.ceil(F.col("count") / (block_rows // 2)).cast("int").alias("blocks")), "buckets")
    dealt = members.join(large, "bucket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("unit", F.least("own", "other").cast("long") * F.col("blocks") + F.greatest("own", "other"))
    dealt = dealt.withColumn("half", F.when(F.expr("own = other"), WHOLE).otherwise(F.expr("own > other").cast("int")))
    dealt = dealt.drop("blocks", "own", "other").repartition("bucket", "unit").sortWithinPartitions("bucket", "unit", "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_runs(batches, ("bucket", "unit")):
            found = [x for a, b in zip(bounds[:-1], bounds[1:]) if b - a > 1
                     for x in [_linked(table.slice(a, b - a), link)] if x is not None]
            if found:
                node, links, low = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(links), pa.array(low)], ["node", "links", "low"])

    return dealt.mapInArrow(compare, "node long, links long, low long")


def _linked(rows: pa.Table, link: Linker) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    half = rows.column("half").to_numpy()
    a, b = link(rows, None if half[0] == WHOLE else half)
    if not a.size:
        return None
    node, weight = rows.column("node").to_numpy(), rows.column("weight").to_numpy()
    links = np.bincount(a, weight[b], len(node)) + np.bincount(b, weight[a], len(node))
    low = np.arange(len(node))  # rows are sorted by node, so the smallest position is the smallest node
    while True:
        next_low = low.copy()
        np.minimum.at(next_low, a, low[b])
        np.minimum.at(next_low, b, low[a])
        next_low = next_low[next_low]
        if (next_low == low).all():
            break
        low = next_low
    linked = np.flatnonzero(links)
    return node[linked], links[linked].astype(np.int64), node[low[linked]]


def candidate_pairs(half: np.ndarray | None, close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the true cells of a square matrix, each pair once, across halves where given."""
    if half is None:
        return np.nonzero(np.triu(close, 1))
    first, second = np.flatnonzero(half == 0), np.flatnonzero(half == 1)
    a, b = np.nonzero(close[np.ix_(first, second)])
    return first[a], second[b]
