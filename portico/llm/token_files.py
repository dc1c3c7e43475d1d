"""Document lengths of flat token files, found by scanning for the end-of-document id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portico.llm.frames import open_uri, spread


def token_counts(files: DataFrame, end_id: int, token_bytes: int = 2, block_tokens: int = 4 << 20) -> DataFrame:
    """Tokens of every document in flat files of little-endian ids that no index describes.

    ``files`` has a ``path`` per file.  Blocks of a file are searched independently; what a
    document has before its block comes from a running maximum over the blocks' last end
    marks, and its place in the file from a running sum of their numbers.

    Returns ``path``, ``ordinal`` (from 0), ``start`` (token offset) and ``n_tokens``,
    without the end id.  Tokens after the last end id are a document too.  An empty file
    has none, and trailing bytes short of a token are left out.
    """
    dtype = np.dtype(f"<u{token_bytes}")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fs.get_file_info(p).size // token_bytes for fs, p in map(open_uri, batch.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(found, pa.int64())], ["path", "size"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, first in zip(*(batch.column(k).to_pylist() for k in ("path", "size", "first"))):
                system, name = open_uri(path)
                with system.open_input_file(name) as f:
                    f.seek(first * token_bytes)
                    ids = np.frombuffer(f.read(min(block_tokens, size - first) * token_bytes), dtype)
                ends = np.flatnonzero(ids == end_id) + first
                if first + len(ids) == size and (not ends.size or ends[-1] != size - 1):
                    ends = np.append(ends, size)  # the file ends within a document
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([first]), pa.array([ends], pa.list_(pa.int64()))], ["path", "first", "ends"])

    located = files.select("path").mapInArrow(sizes, "path string, size long").where("size > 0")
    blocks = located.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(block_tokens).cast("long"))))
    found = spread(blocks, "path", "first").mapInArrow(search, "path string, first long, ends array<long>")
    before = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    found = found.select("path", "ends", F.coalesce(F.max(F.element_at(F.expr("if(size(ends) > 0, ends, null)"), -1)).over(before), F.lit(-1)).alias("previous"),
                         F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"))
    each = found.select("path", "ends", "previous", "documents", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("previous")).otherwise(F.expr("ends[greatest(i - 1, 0)]")) + 1
    return each.select("path", (F.col("documents") + F.col("i")).alias("ordinal"), start.alias("start"), (F.col("end") - start).alias("n_tokens"))
