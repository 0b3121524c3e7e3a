"""Clustering of vectors around centroids with exact integer arithmetic, so that results are the same on any cluster.

The dot product of each vector with each centroid is stored with the vector. When a centroid moves, only the components
that have changed are multiplied again, and the stored products are corrected by the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketflow.llm.rows import lists
from marketflow.sources.tables import new_workspace

#: Components must be smaller than this after scaling, so that sums of products fit in 64 bits.
LARGEST = 1 << 24

_STORED = "id long, vector array<int>, dots array<long>"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.int64)


def _integers(size: int, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Vectors of the right length and finite components, as integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = [], []
            for i, value in zip(batch.column("id").to_pylist(), batch.column("vector"), strict=True):
                if not value.is_valid or len(value) != size or value.values.null_count:
                    continue
                scaled = np.floor(value.values.to_numpy() * float(scale))
                if not np.isfinite(scaled).all():
                    continue
                if np.abs(scaled).max() >= LARGEST:
                    raise ValueError(f"vector {i} has a component of {LARGEST // scale} or more")
                ids.append(i)
                vectors.append(scaled.astype(np.int32))
            flat = np.concatenate([*vectors, np.zeros(0, dtype=np.int32)])
            sizes = np.full(len(ids), size, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), lists(sizes, pa.array(flat))], ["id", "vector"])

    return run


def _corrected(before: np.ndarray | None, after: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stored dot products after the centroids have moved; without earlier centroids, all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"))
            if before is None:
                dots = vectors @ after.T
            else:
                dots = _matrix(batch.column("dots"))
                for centroid, change in enumerate(after - before):
                    if len(moved := np.flatnonzero(change)):
                        dots[:, centroid] += vectors[:, moved] @ change[moved]
            sizes = np.full(len(dots), len(after), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), lists(sizes, pa.array(dots.ravel()))], ["id", "vector", "dots"])

    return run


def _nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors, the number of each one's nearest centroid, and the squared distance to it."""
    vectors = _matrix(batch.column("vector"))
    from_centroid = (centroids**2).sum(axis=1) - 2 * _matrix(batch.column("dots"))
    nearest = from_centroid.argmin(axis=1)
    return vectors, nearest, (vectors**2).sum(axis=1) + from_centroid[np.arange(len(vectors)), nearest]


def _sums(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number and sum of the vectors nearest to each centroid: one row per centroid from each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            vectors, nearest, _ = _nearest(batch, centroids)
            np.add.at(sums, nearest, vectors)
            n += np.bincount(nearest, minlength=len(n))
        used = np.flatnonzero(n)
        sizes = np.full(len(used), centroids.shape[1], dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used]), lists(sizes, pa.array(sums[used].ravel()))], ["cluster", "n", "total"])

    return run


def _assigned(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, nearest, distance = _nearest(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(nearest.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    return run


def _moved(stored: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Floored mean of the vectors of each centroid; one without vectors stays."""
    sums = stored.mapInArrow(_sums(centroids), "cluster long, n long, total array<long>")
    size = centroids.shape[1]
    added = sums.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(size)]).alias("total"))
    moved = centroids.copy()
    for row in added.collect():  # one row per centroid
        moved[row.cluster] = np.array(row.total, dtype=np.int64) // row.n
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: str = "1",
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """Assign vectors to the nearest of some centroids, which move to the middle of their vectors in each round.

    Components are multiplied by `scale` and rounded down; all else is exact. The first centroids are the vectors whose
    ids have the smallest hashes. Returns one row per vector: its id, `cluster`, `distance` (squared), `cluster_inertia`
    and `inertia` (distances summed over the cluster and over all), `centroid`, the final centroid's components.

    Vectors that are null, have another length than `size` or hold null or non-finite components are left out. Equal
    distances go to the smaller cluster number. With fewer vectors than `clusters`, each starts a centroid; an empty table
    gives an empty result. Repeated rows count each for itself, and a null id hashes as an empty one. Other columns are
    neither read nor returned. A component of 2**24 or more after scaling is an error, as sums might not fit in 64 bits.
    """
    spark, folder = vectors.sparkSession, new_workspace(vectors.sparkSession, "centroids")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows.mapInArrow(_integers(size, scale), "id long, vector array<int>").write.parquet(f"{folder}/vectors")
    stored = spark.read.parquet(f"{folder}/vectors")

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = stored.orderBy(drawn, "vector").limit(clusters).collect()
    before, after = None, np.array([r.vector for r in first], dtype=np.int64).reshape(-1, size)
    for number in range(rounds + 1 if first else 0):
        stored.mapInArrow(_corrected(before, after), _STORED).write.parquet(f"{folder}/{number}")
        stored = spark.read.parquet(f"{folder}/{number}")
        if number < rounds:
            before, after = after, _moved(stored, after)

    if first:
        assigned = stored.mapInArrow(_assigned(after), "id long, cluster int, distance long")
    else:
        assigned = stored.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    total = sum(inertia.values())
    found = [(c, i, total, after[c].tolist()) for c, i in inertia.items()]
    about = spark.createDataFrame(found, "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    return assigned.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid",
    )
