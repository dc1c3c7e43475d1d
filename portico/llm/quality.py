"""Text quality from how well a text compresses with a good and with a bad dictionary."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.llm.frames import stage

BLOCK_BYTES = 1024
DICTIONARY_BYTES = 512 << 10
LEVEL = 3
KEEP_FROM = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the weights that turn sizes into a probability."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Probability (0 to 1) that a whole text is good; null counts as empty."""

        def scored(texts: pa.Array) -> pa.Array:
            sizes = np.array([measure(x.as_py() or b"", self.good, self.bad) for x in texts.cast(pa.binary())]).reshape(-1, 3)
            return pa.array(_probability(sizes, np.array(self.weights)))

        return F.arrow_udf(scored, "double")(text)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                sample_docs: int = 6000, sample_blocks: int = 6000) -> QualityModel:
    """Learn from labelled documents (1 good, 0 bad; other labels are left out).

    At most ``sample_docs`` documents of each label are read.  Blocks of half of them, at
    most ``sample_blocks`` a label, make the dictionaries; the other half calibrates the
    score, weighted to the labels' true shares.  Without documents of both labels every
    score is the share of good ones, or a half if there are none at all.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1) and id is not null")
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    chosen = [labels.where(F.col("label") == x).orderBy(F.xxhash64("id"), "id").limit(sample_docs) for x in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # The sample's size is bounded by sample_docs, whatever the size of the tables.
    texts = stage(texts.join(F.broadcast(chosen[0].union(chosen[1])), "id").withColumn("half", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2))), "labelled-texts")

    blocks = texts.where("half = 0").select("label", "text").mapInArrow(_cut, "label int, block binary")
    good, bad = (_dictionary([bytes(r.block) for r in blocks.where(F.col("label") == x).orderBy(F.xxhash64("block")).limit(sample_blocks).collect()]) for x in (1, 0))
    measured = F.arrow_udf(lambda x: pa.array([measure(t.as_py(), good, bad) for t in x.cast(pa.binary())], pa.list_(pa.float64())), "array<double>")
    rows = texts.where("half = 1").select("label", measured("text").alias("sizes")).collect() if good and bad else []
    seen = {x: sum(r.label == x for r in rows) for x in (0, 1)}
    if not (seen[0] and seen[1]):
        share = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
        return QualityModel(b"", b"", (float(np.log((share + 1e-3) / (1 - share + 1e-3))), 0.0, 0.0, 0.0))
    weights = _fit(np.array([r.sizes for r in rows]), np.array([r.label for r in rows]), np.array([counts[r.label] / seen[r.label] for r in rows]))
    return QualityModel(good, bad, tuple(weights.tolist()))


def blocks_of(text: bytes) -> list[bytes]:
    return [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]


def measure(text: bytes, good: bytes, bad: bytes) -> list[float]:
    """Compressed sizes with both dictionaries: their difference, relative and per byte, and the rate."""
    if not (text and good and bad):
        return [0.0, 0.0, 0.0]
    # Each block is compressed alone: a long text would otherwise soon match only itself.
    sizes = [sum(len(c.compress(block)) for block in blocks_of(text)) for c in (_compressor(good), _compressor(bad))]
    gain, total = sizes[1] - sizes[0], sizes[0] + sizes[1]
    return [gain / total, float(np.log(total / 2 / (len(text) + 20))), gain / (len(text) + 100)]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label, text in zip(batch.column("label").to_pylist(), batch.column("text").cast(pa.binary())):
            blocks = blocks_of(text.as_py())
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(blocks), pa.int32()), pa.array(blocks, pa.binary())], ["label", "block"])


def _dictionary(blocks: list[bytes]) -> bytes:
    size = min(DICTIONARY_BYTES, sum(map(len, blocks)) // 8)
    try:
        return zstandard.train_dictionary(size, blocks).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little text to train on: the text itself serves
        return b"".join(blocks)[:DICTIONARY_BYTES]


def _probability(sizes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + sizes @ weights[1:], -30, 30)))


def _fit(sizes: np.ndarray, labels: np.ndarray, importance: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Logistic regression by Newton steps."""
    x, weights = np.c_[np.ones(len(sizes)), sizes], np.zeros(sizes.shape[1] + 1)
    for _ in range(50):
        p = _probability(sizes, weights)
        slope = x.T @ (importance * (p - labels)) + ridge * weights
        weights = weights - np.linalg.solve((x * (importance * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
    return weights


def held_out(id_col: str) -> Column:
    """One row in five, by its id: kept from training so that scores can be judged on it."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """The model fitted to ``labels`` without the held-out documents."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return fit_quality(docs, labels.where(~held_out("doc_id")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, with a decision to keep it or not."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = docs.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"),
                         quality_model(spark, docs, data_dir).score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))
