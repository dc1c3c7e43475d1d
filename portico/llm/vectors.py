"""Near-duplicate vectors: random-hyperplane sign hashing, exact cosines, connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.llm.buckets import bucket_links, candidate_pairs
from portico.llm.components import connected_components
from portico.llm.frames import stage


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 min_cosine: float = 0.95, miss: float = 1e-6, seed: int = 7) -> DataFrame:
    """Group vectors whose cosine similarity is at least ``min_cosine``.

    Each table hashes a vector to the signs of its products with random directions; vectors
    that share a bucket of any table are compared exactly, in double precision.  Signs per
    table grow with the logarithm of the row count, and there are enough tables that a pair
    at the threshold is missed with probability ``miss``.  Equal vectors are compared once.

    Returns one row per id: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (whether it is that smallest id).
    Null or zero vectors, and those with null or non-finite components, link with nothing,
    and only vectors of one length are compared.  Rows that repeat an id count as one
    vector, the largest of theirs; rows without an id form one such vector.
    """
    ids = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.expr("size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
                    " and exists(vector, x -> x <> 0)")
    ids = ids.withColumn("vector", F.when(usable, F.col("vector")))
    ids = stage(ids.groupBy("id").agg(F.max("vector").alias("vector")), "vectors")
    comparable = ids.where("id is not null and vector is not null")
    distinct = comparable.groupBy("vector").agg(F.min("id").alias("node"), F.count("id").alias("weight"))
    signed, tables = _signed(distinct, min_cosine, miss, seed)
    members = signed.select("*", F.posexplode("signs").alias("table", "sign"))
    members = members.withColumn("bucket", F.xxhash64("table", "sign", F.size("vector")))

    found = stage(bucket_links(members, _closer_than(min_cosine, tables)), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found, "node", "low")
    nodes = signed.select("vector", "node", "weight").join(links, "node", "left").join(components, "node", "left")
    nodes = nodes.select("vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                         F.coalesce("component", "node").alias("component_id"))
    result = ids.join(nodes, "vector", "left")
    return result.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.expr("component_id = id"), F.lit(True)).alias("kept"))


def _signed(distinct: DataFrame, min_cosine: float, miss: float, seed: int) -> tuple[DataFrame, int]:
    """Stage the vectors with the sign hash of every table."""
    distinct = stage(distinct, "distinct-vectors")
    signs = max(4, min(30, math.ceil(math.log2(max(distinct.count(), 1) / 32 + 1))))
    same = (1 - math.acos(min_cosine) / math.pi) ** signs
    tables = math.ceil(math.log(miss) / math.log1p(-same))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions: dict[int, np.ndarray] = {}
        for batch in batches:
            hashes = []
            for vector in batch.column("vector"):
                x = vector.values.to_numpy()
                if len(x) not in directions:
                    directions[len(x)] = np.random.default_rng((seed, len(x))).standard_normal((tables * signs, len(x)))
                bits = (directions[len(x)] @ (x / np.abs(x).max()) > 0).reshape(tables, signs)
                hashes.append(bits @ (1 << np.arange(signs)))
            hashes = pa.array(hashes, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, hashes], [*batch.schema.names, "signs"])

    return stage(distinct.mapInArrow(sign, "vector array<double>, node long, weight long, signs array<int>"), "signed-vectors"), tables


def _closer_than(min_cosine: float, tables: int):
    def link(rows: pa.Table, half: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        vectors = _matrix(rows, "vector")
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        a, b = candidate_pairs(half, vectors @ vectors.T >= min_cosine)
        signs = _matrix(rows, "signs")
        for earlier in range(rows.column("table")[0].as_py()):  # a pair counts in the first table that has it
            if not a.size:
                break
            new = signs[a, earlier] != signs[b, earlier]
            a, b = a[new], b[new]
        return a, b

    return link


def _matrix(rows: pa.Table, column: str) -> np.ndarray:
    return rows.column(column).combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``embeddings`` table, whatever the labels."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
