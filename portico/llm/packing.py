"""Packing token runs into training sequences of a fixed length with little padding."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portico.llm.frames import stage
from portico.llm.tokens import default_tokenizer, encoder

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 max_tokens: int = SEQUENCE_TOKENS, end_id: int = END_OF_TEXT) -> DataFrame:
    """Tokenise whole texts, each closed by ``end_id``, and cut them into pieces of at most ``max_tokens``.

    Returns the id, ``start`` (ids of the text before the piece), ``length``, ``doc_tokens``
    and ``ids`` (little-endian unsigned 32-bit).  A null or empty text has the end id only.
    """

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode_marked, np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            owner, start, total, ids = [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                tokens = encode(text) + end
                for at in range(0, len(tokens), 4 * max_tokens):
                    owner.append(i)
                    start.append(at // 4)
                    total.append(len(tokens) // 4)
                    ids.append(tokens[at:at + 4 * max_tokens])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner, pa.int64())), pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(total, pa.int64()), pa.array(ids, pa.binary())], ["id", "start", "length", "doc_tokens", "ids"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(tokenise, "id long, start long, length long, doc_tokens long, ids binary").withColumnRenamed("id", id_col)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = 16384, seed: int = 11) -> DataFrame:
    """Place pieces (``length`` from 1 to ``capacity``) into sequences; adds ``sequence_id`` and ``offset``.

    Pieces are dealt at random into groups of about ``group_pieces``, and each group is
    packed by itself with first-fit decreasing.  All other columns pass through.
    """
    dealt = stage(pieces.withColumn("_deal", F.rand(seed)), "pieces")
    groups = max(1, math.ceil(dealt.count() / group_pieces))
    dealt = dealt.withColumn("_deal", F.least(F.floor(F.col("_deal") * groups), F.lit(groups - 1)).cast("long"))

    def place(rows: pa.Table) -> pa.Table:
        group = rows.column("_deal")[0].as_py()
        sequence, offset = first_fit_decreasing(rows.column("length").to_numpy(), capacity)
        rows = rows.drop_columns(["_deal"]).append_column("sequence_id", pa.array(group * (1 << 32) + sequence))
        return rows.append_column("offset", pa.array(offset))

    schema = T.StructType([f for f in dealt.schema.fields if f.name != "_deal"]).add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy("_deal").applyInArrow(place, schema)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the place in it of each length, longest first, each in the first bin with room.

    The free room of all bins lies in the leaves of a tournament tree whose inner nodes
    hold the larger room below them, so the first fitting bin is one walk from the root.
    """
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            larger = max(room[2 * node], room[2 * node + 1])
            if room[node] == larger:
                break
            room[node] = larger
    return bins, offsets


def packed_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids instead of the ids."""
    pieces = token_pieces(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids"))
    return pack(pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2,048 tokens."""
    return packed_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer())
