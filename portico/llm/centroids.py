"""Clustering around centroids, each vector's nearest one found by the threshold algorithm."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.llm.frames import stage

LIMIT = 1 << 27  # components beyond count as this, so that squared distances fit into a long
CELLS_AT_ONCE = 1 << 18


@dataclass
class Centroids:
    """Centroids of integer components, with a sorted list of them for each dimension."""

    points: np.ndarray

    def __post_init__(self) -> None:
        n, dims = self.points.shape
        order = np.argsort(self.points, axis=0, kind="stable")
        far = np.full((dims, 1), 4 * LIMIT, np.int64)
        # One row for each dimension, with a value out of reach at both ends.
        self.values = np.hstack([-far, np.take_along_axis(self.points, order, 0).T, far])
        self.numbers = np.hstack([far * 0, order.T, far * 0])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid (the smaller one on ties) and the squared distance to it."""
        step = max(1, CELLS_AT_ONCE // self.points.size)
        parts = [self._nearest(vectors[i:i + step]) for i in range(0, len(vectors), step)]
        return tuple(np.concatenate(x) for x in zip(*parts))

    def _nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Walk all lists outward from the vectors' own values, one centroid a list and step.

        A centroid that no list has shown yet is at least as far in each dimension as the
        last one shown there.  Once the squares of these gaps add up to more than the best
        distance found, no other centroid can be nearer or as near.
        """
        n, dims = self.points.shape
        distance = np.full((len(vectors), n), np.iinfo(np.int64).max)
        above = np.stack([np.searchsorted(self.values[d], vectors[:, d]) for d in range(dims)], axis=1)
        below, row, active = above - 1, np.arange(dims), np.arange(len(vectors))
        for _ in range(n):
            mine = vectors[active]
            up, down = self.values[row, above] - mine, mine - self.values[row, below]
            rising = up < down
            shown = self.numbers[row, np.where(rising, above, below)]
            new = np.zeros((len(active), n), dtype=bool)
            new[np.arange(len(active))[:, None], shown] = True
            who, which = np.nonzero(new & (distance[active] == np.iinfo(np.int64).max))
            gaps = mine[who] - self.points[which]
            distance[active[who], which] = np.einsum("ij,ij->i", gaps, gaps)
            frontier = np.minimum(up, down)
            on = np.einsum("ij,ij->i", frontier, frontier) <= distance[active].min(axis=1)
            active, above, below = active[on], (above + rising)[on], (below - ~rising)[on]
            if not active.size:
                break
        number = distance.argmin(axis=1)
        return number, distance[np.arange(len(vectors)), number]


def cluster(vectors: DataFrame, seeds: int = 40, rounds: int = 5, scale: int = 256, dims: int = 64, order: Column | None = None,
            id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to centroids that move to the middle of their vectors in each round.

    Components are turned into integers, floor(``scale`` * x), so sums and distances are
    exact and do not depend on how the rows are dealt out.  Vectors that are null, have
    another number of components than ``dims``, or hold null or non-finite ones are left out.
    The first centroids are the ``seeds`` vectors lowest by ``order`` (a hash of the id
    unless given), or all if there are fewer; a centroid without vectors stays where it is.

    Returns a row per vector (``id_col``, ``cluster``, ``distance``, squared; repeated rows
    stay repeated) and the final centroids.  Every round reads the vectors once and shuffles
    a sum per task, centroid and dimension; the driver holds the centroids only.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    wanted = (F.size(vector_col) == dims) & F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    order = F.xxhash64(id_col) if order is None else order
    kept = vectors.where(F.col(vector_col).isNotNull() & wanted).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), order.alias("order"))
    first = kept.orderBy("order", "vector").limit(seeds).select("vector").collect()
    if not first:
        return kept.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.empty((0, dims), np.int64)
    kept = kept.drop("order")
    points = _integers(np.array([r.vector for r in first]), scale)
    for _ in range(rounds):
        points = _moved(kept, points, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = Centroids(points)
        for batch in filter(len, batches):
            number, distance = centroids.nearest(_components(batch, dims, scale))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(number.astype(np.int32)), pa.array(distance)], [id_col, "cluster", "distance"])

    return kept.mapInArrow(assign, f"`{id_col}` {kind}, cluster int, distance long"), points


def _integers(vectors: np.ndarray, scale: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.clip(np.floor(scale * vectors), -LIMIT, LIMIT).astype(np.int64)


def _components(batch: pa.RecordBatch, dims: int, scale: int) -> np.ndarray:
    return _integers(batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims), scale)


def _moved(kept: DataFrame, points: np.ndarray, scale: int) -> np.ndarray:
    """Centroids moved to floor(sum / count) of their vectors."""
    dims = points.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, sums, counts = Centroids(points), np.zeros_like(points), np.zeros(len(points), np.int64)
        for batch in filter(len, batches):
            vectors = _components(batch, dims, scale)
            number, _ = centroids.nearest(vectors)
            np.add.at(sums, number, vectors)
            counts += np.bincount(number, minlength=len(points))
        cells = np.indices(sums.shape).reshape(2, -1)[:, np.repeat(counts > 0, dims)]
        yield pa.RecordBatch.from_arrays([pa.array(cells[0]), pa.array(cells[1]), pa.array(sums[cells[0], cells[1]]), pa.array(counts[cells[0]])], ["number", "dim", "total", "n"])

    sums = kept.select("vector").mapInArrow(add, "number long, dim long, total long, n long").groupBy("number", "dim").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    moved = points.copy()
    for number, dim, total, n in sums.collect():  # one row for each centroid and dimension
        moved[number, dim] = total // n
    return moved


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector of ``embeddings``, how tight clusters are, and a hash of their centroids."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    assigned, points = cluster(vectors, order=F.sha2(F.concat(F.lit("2:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256))
    assigned = stage(assigned, "clusters")
    inertia = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.try_sum("cluster_inertia").alias("inertia"))
    texts = spark.createDataFrame([(i, ",".join(map(str, p))) for i, p in enumerate(points.tolist())], "cluster int, components string")
    clusters = inertia.join(texts, "cluster").select("cluster", "cluster_inertia", F.lit(total.first()[0]).cast("long").alias("inertia"), F.sha2("components", 256).alias("centroid_sha256"))
    # One row for each centroid.
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
