"""Near-duplicate vectors by Euclidean p-stable hashing.

For vectors of length one, Euclidean distance and cosine tell the same. Each table of the index projects a vector on
random directions, cuts the results into steps and takes the steps as a bucket. Vectors that share a bucket in any
table are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketflow.llm.components import components
from marketflow.llm.rows import lists
from marketflow.llm.words import mix

#: Tables, random directions in each, and width of a step. Of pairs at cosine 0.95, 99 in 100 share a bucket, and more
#: of closer ones; unrelated vectors share one in 100,000 buckets.
TABLES, DIRECTIONS, STEP = 40, 16, 2.0
#: Vectors of one bucket that a task compares with as many others at a time, and rows of small buckets in one group.
BLOCK, GROUP = 2_000, 20_000


def _unit(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    table = values.astype(np.float64).reshape(len(counts), -1)
    table = table / np.abs(table).max(axis=1, keepdims=True)
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def _signatures(seed: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column("vector").value_lengths().to_numpy()
            vectors = np.split(batch.column("vector").flatten().to_numpy(), np.cumsum(counts)[:-1])
            for size in np.unique(counts):
                rows = np.flatnonzero(counts == size)
                unit = _unit(np.concatenate([vectors[r] for r in rows]), counts[rows])
                random = np.random.default_rng([seed, int(size)])
                directions = random.standard_normal((size, TABLES * DIRECTIONS))
                steps = np.floor(unit @ directions / STEP + random.random(TABLES * DIRECTIONS)).astype(np.int64)
                key = np.full((len(rows), TABLES), size, dtype=np.uint64)
                for d in range(DIRECTIONS):
                    key = mix(key ^ steps[:, d::DIRECTIONS].view(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows)), lists(np.full(len(rows), TABLES), pa.array((key >> np.uint64(32)).astype(np.uint32).view(np.int32).ravel()))],
                    ["id", "buckets"],
                )

    return work


def _compare(threshold: float):
    """Links between rows of the same bucket, and for two blocks of a crowded one, between the blocks."""

    def work(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["table", "bucket", "low", "high"], ignore_index=True)
        place = rows[["table", "bucket", "low", "high"]].to_numpy()
        bucket = np.concatenate([[0], np.cumsum((place[1:] != place[:-1]).any(axis=1))])
        ids, copies, block, table = (rows[c].to_numpy() for c in ("id", "copies", "block", "table"))
        across = (rows["low"] != rows["high"]).to_numpy()
        length = rows["vector"].map(len).to_numpy()
        vectors = np.zeros((len(rows), length.max()))
        for size in np.unique(length):
            of_size = np.flatnonzero(length == size)
            vectors[of_size, :size] = _unit(np.concatenate(rows["vector"].to_numpy()[of_size]), of_size)
        buckets = np.stack(rows["buckets"].to_numpy())
        earlier = np.arange(buckets.shape[1]) < table[:, None]
        a, b, first = [], [], np.arange(len(rows))
        for apart in range(1, np.bincount(bucket).max()):
            first = first[first + apart < len(rows)]
            first = first[bucket[first] == bucket[first + apart]]
            i = first[~across[first] | (block[first] != block[first + apart])]
            i = i[np.einsum("ij,ij->i", vectors[i], vectors[i + apart]) >= threshold]
            i = i[length[i] == length[i + apart]]
            i = i[~((buckets[i] == buckets[i + apart]) & earlier[i]).any(axis=1)]  # else an earlier table has the pair
            a.append(i)
            b.append(i + apart)
        a, b = np.concatenate([*a, first[:0]]), np.concatenate([*b, first[:0]])
        n = np.bincount(a, weights=copies[b], minlength=len(ids)) + np.bincount(b, weights=copies[a], minlength=len(ids))
        reach, before = ids.copy(), None
        while before is None or (reach != before).any():  # the smallest id that each row reaches inside its bucket
            before = reach.copy()
            np.minimum.at(reach, a, before[b])
            np.minimum.at(reach, b, reach[a])
        linked = n > 0
        return pd.DataFrame({"id": ids[linked], "n": n[linked].astype(np.int64), "other": reach[linked]})

    return work


def vector_neighbours(
    vectors: DataFrame, threshold: float = 0.95, seed: int = 0, id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine is at least `threshold`, and group those that links connect.

    Returns `id`; `n_links`, the number of other rows linked directly; `component`, the smallest id reachable by
    links. Every link is exact; a pair is missed if it shares no bucket, which is rarer than one in 100 at cosine
    0.95 and never happens to equal vectors. A vector that is null, empty or zero, or has a null or non-finite
    component, links with nothing. Vectors of different lengths don't link. Ids must be unique; rows without id are left out.

    Equal vectors are compared once. A crowded bucket is cut into blocks that different tasks compare, and each pair
    counts in the first table where it meets, so no list of pairs is ever built.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).where("id is not null")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    content = [F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2")]
    valid = rows.where(sound)
    distinct = valid.groupBy(*content).agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    distinct = distinct.checkpoint()
    signed = distinct.select("id", "vector").mapInArrow(_signatures(seed), "id long, buckets array<int>")
    placed = signed.select("id", F.posexplode("buckets").alias("table", "bucket"))
    crowded = placed.groupBy("table", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    groups = distinct.count() * TABLES // GROUP + 1
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    block = F.pmod(F.hash("id"), blocks)
    members = (
        placed.join(crowded, ["table", "bucket"])
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .withColumn("group", F.when(blocks == 1, F.pmod(F.xxhash64("table", "bucket"), groups)).otherwise(F.xxhash64("table", "bucket", "low", "high")))
        .select("id", "group", "table", "bucket", "block", "low", "high")
    )
    found = (
        members.join(distinct.join(signed, "id").select("id", "vector", "buckets", "copies"), "id")
        .groupBy("group").applyInPandas(_compare(threshold), "id long, n long, other long")
    ).checkpoint()
    connected = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    of_distinct = (
        distinct.select("h1", "h2", "id", "copies")
        .join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left").join(connected, "id", "left")
        .select("h1", "h2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    return rows.select("id", F.when(sound, content[0]).alias("h1"), F.when(sound, content[1]).alias("h2")).join(
        of_distinct, ["h1", "h2"], "left",
    ).select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
