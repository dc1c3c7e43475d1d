"""Near-duplicate texts by SimHash fingerprints, searched with pigeonring filtering."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.llm.buckets import bucket_links, candidate_pairs
from portico.llm.components import connected_components
from portico.llm.frames import stage

BITS = 64
HASH_SEED = 42


def near_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group texts whose fingerprints differ in at most ``max_distance`` bits.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id`` (smallest id reachable over links).  A null text counts as empty; the
    fingerprint of a text without words is zero and links like any other.  Rows that share
    an id keep a fingerprint each; rows without an id join no group.
    """
    prints = stage(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stage(prints.where("id is not null").groupBy("print").agg(F.min("id").alias("node")), "distinct-fingerprints")
    components = connected_components(fingerprint_links(distinct, max_distance), "node", "low")
    labels = distinct.join(components, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "print", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id`` and ``print``, the SimHash of each whole text as a signed 64-bit number."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = simhash([x.as_py() for x in batch.column("text").cast(pa.binary())], shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints)], ["id", "print"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(measure, "id long, print long")


# Row b holds the bits of byte b in eight lanes of a byte each, so 255 rows can be added at once.
LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def simhash(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """Set a bit where more than half of a text's shingle hashes have it."""
    prints = np.zeros(len(texts), dtype=np.uint64)
    for i, text in enumerate(texts):
        hashes = shingle_hashes(text, shingle_words)
        if hashes.size:
            lanes = LANES[hashes.view(np.uint8).reshape(-1, 8)]
            sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
            ones = sums.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
            prints[i] = np.packbits(2 * ones > hashes.size, bitorder="little").view(np.uint64)[0]
    return prints.view(np.int64)


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """XXH64 of every run of words, A-Z in lower case, words parted by ASCII white space."""
    words = text.lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    return np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, len(words) - last)


def ring_segments(max_distance: int) -> list[tuple[int, int]]:
    """First bit and width of each segment; one more segment than bits may differ."""
    edges = [BITS * i // (max_distance + 1) for i in range(max_distance + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def ring_chains(max_distance: int) -> list[list[tuple[int, int]]]:
    """For each starting segment: masks of its chains by length, and the differences each may have.

    If two fingerprints differ in at most d bits, then on the ring of m segments some start
    exists from which the first l segments together differ in at most l * d / m bits, for
    every l.  With m = d + 1 the first segment is equal, and the first two differ in one bit
    at most.
    """
    segments = ring_segments(max_distance)
    m, chains = len(segments), []
    for start in range(m):
        mask, chain = 0, []
        for length in range(1, m + 1):
            first, width = segments[(start + length - 1) % m]
            mask |= ((1 << width) - 1) << first
            chain.append((mask, length * max_distance // m))
        chains.append(chain)
    return chains


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links between distinct fingerprints (``print``, ``node``), as in ``bucket_links``.

    A chain starts with an equal segment, and its second segment differs in at most one
    bit, so one of that segment's halves is equal too: the equal segment and half are the
    bucket.  Within it the longer chains are checked first and whole fingerprints last.
    """
    segments, chains = ring_segments(max_distance), ring_chains(max_distance)
    keys, m = [], len(segments)
    for start in range(m):
        equal, (first, width) = chains[start][0][0], segments[(start + 1) % m]
        for a, b in ((0, width // 2), (width // 2, width)) if m > 1 else ((0, 0),):
            keys.append((start, equal | ((1 << b) - (1 << a)) << first))
    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    parts = F.array(*(F.struct(F.lit(start).alias("start"), F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(signed(mask)))).alias("bucket"))
                      for i, (start, mask) in enumerate(keys)))
    members = distinct.select("print", "node", F.lit(1).cast("long").alias("weight"), F.inline(parts))

    def link(rows: pa.Table, half: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        prints = rows.column("print").to_numpy().view(np.uint64)
        chain = chains[rows.column("start")[0].as_py()]
        differ = prints[:, None] ^ prints[None, :]
        mask, most = chain[min(2, len(chain) - 1)]
        a, b = candidate_pairs(half, np.bitwise_count(differ & np.uint64(mask)) <= most)
        for mask, most in chain[3:]:
            near = np.bitwise_count((prints[a] ^ prints[b]) & np.uint64(mask)) <= most
            a, b = a[near], b[near]
        return a, b

    return bucket_links(members, link)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
