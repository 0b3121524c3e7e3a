"""Helpers for operators that pass whole rows through Arrow functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F, types as T

#: Stands for a missing id: smaller than any other.
NO_ID = -(1 << 63)


def row_rank(name: str) -> Column:
    """An integer id that is never null; a null id counts as the smallest."""
    return F.coalesce(F.col(name).cast("long"), F.lit(NO_ID))


def fresh(prefix: str, taken: list[str]) -> str:
    """A column name that no existing column has, in any case."""
    lower = {name.lower() for name in taken}
    while prefix.lower() in lower:
        prefix += "_"
    return prefix


def packed(frame: DataFrame, *apart: str) -> Column:
    """All columns but those named, as one struct, so that their names clash with nothing."""
    kept = [F.col(f"`{c.replace('`', '``')}`") for c in frame.columns if c not in apart]
    return F.struct(*kept) if kept else F.struct(F.lit(None).cast("boolean").alias("none"))


def unpacked(column: str, frame: DataFrame, *apart: str) -> list[Column]:
    """The columns that packed() put into a struct, with their names."""
    return [F.col(column).getField(c).alias(c) for c in frame.columns if c not in apart]


def with_arrays(
    frame: DataFrame, work: Callable[[pa.RecordBatch], dict[str, pa.Array]], added: str, drop: tuple[str, ...] = (),
) -> DataFrame:
    """Add columns (DDL in added) that work computes for each batch, and drop others."""
    kept = [c for c in frame.columns if c not in drop]
    schema = T.StructType([frame.schema[c] for c in kept] + T._parse_datatype_string(added).fields)
    names = [f.name for f in schema.fields[len(kept):]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = work(batch)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [new[n] for n in names], kept + names)

    return frame.mapInArrow(run, schema)


def lists(counts: np.ndarray, values: pa.Array) -> pa.Array:
    """Consecutive values as lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for length[0] values, then the same for the next."""
    total = int(length.sum())
    jump = np.repeat(start - np.concatenate([[0], np.cumsum(length)[:-1]]), length) if len(length) else np.zeros(0, int)
    return jump.astype(np.int64) + np.arange(total)


def compressed(texts: pa.Array) -> pa.Array:
    """Each text as Zstandard bytes, so that whole texts take less room on their way between tasks."""
    pack = zstandard.ZstdCompressor(level=3).compress
    return pa.array([None if t is None else pack(t.encode()) for t in texts.to_pylist()], pa.binary())


def uncompressed(packed: pa.Array) -> pa.Array:
    unpack = zstandard.ZstdDecompressor().decompress
    return pa.array([None if p is None else unpack(p).decode() for p in packed.to_pylist()], pa.string())
