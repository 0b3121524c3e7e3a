"""Document lengths in flat token files that have no index.

A flat file is one long row of token ids; a separator id ends each document. Blocks of a file are searched
independently. Documents that lie inside a block are measured there, and those that cross blocks are put together by a
running maximum of separator positions over the blocks of each file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

#: Blocks whose running maximum one task computes; longer files are joined by a second scan over such stretches.
STRETCH = 4096


def read_token_blocks(spark: SparkSession, path: str, block_bytes: int = 1 << 20) -> DataFrame:
    """Blocks (`file`, `position` in bytes, `content`) of all files in a folder of flat token files below 2 GB each."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                data = content.as_buffer()
                for at in range(0, len(data), block_bytes):
                    yield pa.RecordBatch.from_arrays([pa.array([file]), pa.array([at]), pa.array([data[at : at + block_bytes]], pa.binary())], ["file", "position", "content"])

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(cut, "file string, position long, content binary")


def document_lengths(blocks: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """Length of each document in flat token files, given as blocks (`file`, `position` in bytes, `content`).

    Tokens are little-endian unsigned integers of `width` bytes, and blocks hold whole tokens and cover their file.
    Returns `file`, `start` (the document's first token, counted from the start of the file) and `n_tokens`, without
    the separator. Two separators in a row enclose an empty document. Tokens behind the last separator are a document
    too; nothing there is none. Null or empty blocks have no tokens.
    """
    kind = np.dtype(f"<u{width}")

    def separators(block: pa.Scalar) -> tuple[np.ndarray, int]:
        tokens = np.frombuffer(block.as_py() or b"", dtype=kind)
        return np.flatnonzero(tokens == separator), len(tokens)

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, at, block in zip(batch.column("file").to_pylist(), batch.column("position").to_pylist(), batch.column("content"), strict=True):
                found = separators(block)[0] + at // width
                yield pa.RecordBatch.from_arrays([pa.array([file] * max(0, len(found) - 1), pa.string()), pa.array(found[:-1] + 1), pa.array(np.diff(found) - 1)], ["file", "start", "n_tokens"])

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at, block in zip(batch.column("position").to_pylist(), batch.column("content"), strict=True):
                found, n = separators(block)
                at //= width
                rows.append((at, at + n, int(found[0]) + at if len(found) else None, int(found[-1]) + at if len(found) else None))
            columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([batch.column("file"), *columns], ["file", "at", "end", "first", "last"])

    names = ("file", "position", "content")
    edge = blocks.select(*names).mapInArrow(edges, "file string, at long, end long, first long, last long")
    edge = edge.checkpoint()
    longest = F.greatest(F.max(F.col("end") - F.col("at")), F.lit(1))
    sizes = edge.groupBy("file").agg(longest.alias("block"), F.max("end").alias("file_end"), F.max("last").alias("file_last"))
    placed = edge.join(sizes.select("file", "block"), "file").withColumn("stretch", F.floor(F.col("at") / (F.col("block") * STRETCH)))
    before = Window.partitionBy("file").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = placed.groupBy("file", "stretch").agg(F.max("last").alias("last")).select("file", "stretch", F.max("last").over(before).alias("carried"))
    within = Window.partitionBy("file", "stretch").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    crossing = (
        placed.withColumn("nearest", F.max("last").over(within)).join(earlier, ["file", "stretch"]).where("first is not null")
        .withColumn("start", F.coalesce("nearest", "carried", F.lit(-1)) + 1).select("file", "start", (F.col("first") - F.col("start")).alias("n_tokens"))
    )
    start = F.coalesce("file_last", F.lit(-1)) + 1
    open_end = sizes.select("file", start.alias("start"), (F.col("file_end") - start).alias("n_tokens")).where("n_tokens > 0")
    return blocks.select(*names).mapInArrow(inside, "file string, start long, n_tokens long").unionAll(crossing).unionAll(open_end)
