"""Removing lines that other documents already hold, without shuffling any text to find them."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.llm.frames import stage

LINES = "id long, version long, n_lines int, position int, high long, low long"
MARKS = LINES + ", pending boolean"


def repeated_line_keeps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """Which lines to keep so that a line repeated across documents stays only in the smallest id.

    A line is known by its text without outer ASCII white space, A-Z in lower case; lines
    with fewer than ``min_chars`` characters then always stay, and so do repeats within the
    one document that keeps the line.

    Returns a row for each document that loses lines: ``id``, ``version`` (hash of the
    text, telling apart rows that share an id), ``n_lines``, ``n_dropped`` and ``keep``, a
    compressed bitmap with a bit per line.  Documents without an id neither lose lines nor
    claim them.

    128-bit line hashes are range-partitioned together with the document id, so a very
    common line spreads over many tasks.  Each task streams its sorted rows and drops all
    but a run's first document; what a range's first run leaves open is settled from one
    document per range.
    """
    lines = _hashed_lines(docs, id_col, text_col, min_chars)
    order = ["high", "low", "id", "version", "position"]
    marks = stage(lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_later_documents, MARKS), "line-marks")
    pending = marks.where("pending")
    first = pending.groupBy("high", "low").agg(F.min("id").alias("first"))
    late = pending.where("position >= 0").join(first, ["high", "low"]).where("id > first")
    dropped = marks.where("not pending").select("id", "version", "n_lines", "position").union(
        late.select("id", "version", "n_lines", "position"))
    dropped = dropped.groupBy("id", "version").agg(F.first("n_lines").alias("n_lines"), F.collect_list("position").alias("positions"))
    return dropped.select("id", "version", F.col("n_lines").cast("long").alias("n_lines"), F.size("positions").cast("long").alias("n_dropped"),
                          F.arrow_udf(_bitmap, "binary")("positions", "n_lines").alias("keep"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """``docs`` with repeated lines taken out of the texts, plus ``n_lines`` (before) and ``n_dropped``.

    Returns ``row`` (the input's columns, the text null only where it was), ``n_lines`` and
    ``n_dropped``.  A null or empty text is one empty line.
    """
    keeps = repeated_line_keeps(docs, id_col, text_col, min_chars)
    text = F.coalesce(F.col(f"row.{text_col}"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row")).withColumn("id", F.col(f"row.{id_col}").cast("long")).withColumn("version", F.xxhash64(text))
    joined = rows.join(keeps.drop("n_lines"), ["id", "version"], "left")
    kept = F.arrow_udf(_kept_lines, "string")(F.col(f"row.{text_col}"), "keep")
    return joined.select(
        F.col("row").withField(text_col, kept).alias("row"),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))


def _hashed_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sizes, positions, digests = [], [], [], []
            for text in batch.column("text").cast(pa.binary()):
                lines = text.as_py().split(b"\n")
                keys = [(i, key) for i, line in enumerate(lines)
                        if len(key := line.strip().lower()) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)]
                sizes.append(len(lines))
                counts.append(len(keys))
                positions.append(np.fromiter((i for i, _ in keys), np.int32, len(keys)))
                digests.append(b"".join(xxhash.xxh3_128_digest(key) for _, key in keys))
            owner = np.repeat(np.arange(len(counts)), counts)
            if owner.size:
                halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(owner)), batch.column("version").take(pa.array(owner)), pa.array(np.array(sizes, np.int32)[owner]),
                     pa.array(np.concatenate(positions)), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())],
                    ["id", "version", "n_lines", "position", "high", "low"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    return texts.where("id is not null").mapInArrow(split, LINES)


def _later_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark lines that an earlier row of the same run gives to a smaller id.

    The first run may have begun in the range before.  Its first document is passed on as
    pending, and so is the first document of the last run, at position -1.
    """
    run, first, opening = None, 0, True
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, ids = (batch.column(k).to_numpy() for k in ("high", "low", "id"))
        new = np.ones(len(ids), dtype=bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        new[0] = run != (high[0], low[0])
        start = np.maximum.accumulate(np.where(new, np.arange(len(ids)), -1))
        firsts = np.where(start < 0, first, ids[start])
        later = ids != firsts
        begun = np.cumsum(new) > (run is None)  # past the range's first run
        pending = ~later & ~begun if opening else np.zeros(len(ids), dtype=bool)
        opening = opening and not begun[-1]
        run, first = (high[-1], low[-1]), firsts[-1]
        marked = later | pending
        if marked.any():
            yield pa.RecordBatch.from_arrays(
                [pc.filter(c, pa.array(marked)) for c in batch.columns] + [pa.array(pending[marked])], [*batch.schema.names, "pending"])
    if run is not None:
        row = {"id": first, "version": 0, "n_lines": 0, "position": -1, "high": run[0], "low": run[1], "pending": True}
        types = {"n_lines": pa.int32(), "position": pa.int32(), "pending": pa.bool_()}
        yield pa.RecordBatch.from_arrays([pa.array([v], types.get(k, pa.int64())) for k, v in row.items()], list(row))


def _bitmap(positions: pa.Array, n_lines: pa.Array) -> pa.Array:
    maps = []
    for dropped, n in zip(positions, n_lines.to_pylist()):
        keep = np.ones(n, dtype=bool)
        keep[dropped.values.to_numpy()] = False
        maps.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(maps, pa.binary())


def _kept_lines(texts: pa.Array, keeps: pa.Array) -> pa.Array:
    if keeps.null_count == len(keeps):
        return texts
    kept = texts.to_pylist()
    for i, keep in enumerate(keeps):
        if keep.is_valid:
            lines = kept[i].split("\n")
            bits = np.unpackbits(np.frombuffer(zlib.decompress(keep.as_py()), np.uint8), count=len(lines))
            kept[i] = "\n".join(line for line, bit in zip(lines, bits.tolist()) if bit)
    return pa.array(kept, pa.string())


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines each document loses to earlier documents, and the hash of what it keeps."""
    kept = without_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("row.text", F.lit("")), 256).alias("kept_sha256"))
