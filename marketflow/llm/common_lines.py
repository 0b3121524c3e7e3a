"""Removal of lines that many documents share, such as menus, licence notes and footers.

Hashes of all lines are sorted over the whole cluster by hash, then document, then position. So the documents that share
a line lie next to each other, and one pass over each sorted part finds the line's first occurrence, which stays, and
whether enough documents have it. Documents get a bitmap of the lines that they keep; their texts are never sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, functions as F

from marketflow.llm.rows import lists, row_rank, with_arrays
from marketflow.sources.tables import new_workspace

WHITE = " \t\n\v\f\r"
#: About so many sorted lines make up a part, which a task may have to hold whole.
PART_LINES = 1_000_000

_SORTED = ("high", "low", "rank", "text_key", "position")


def _line_hashes(min_chars: int) -> Callable[[pa.RecordBatch], dict[str, pa.Array]]:
    """Number of lines of each text, and the position and 128-bit hash of its long ones."""

    def work(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        n_lines, n_long, positions, hashes = [], [], [], []
        for value in batch.column("text"):
            lines, before = (value.as_py() or "").split("\n"), len(positions)
            for position, line in enumerate(lines):
                if len(line) >= min_chars and len(key := line.strip(WHITE)) >= min_chars:
                    positions.append(position)
                    hashes.append(xxhash.xxh3_128_digest(key.encode().lower()))  # bytes change only A to Z
            n_lines.append(len(lines))
            n_long.append(len(positions) - before)
        halves = np.frombuffer(b"".join(hashes), dtype=np.int64).reshape(-1, 2)
        found = pa.StructArray.from_arrays(
            [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(positions, pa.int32())], ["high", "low", "position"],
        )
        return {"n_lines": pa.array(n_lines, pa.int64()), "lines": lists(np.array(n_long, dtype=np.int64), found)}

    return work


def _decide(min_docs: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lines to drop, from lines sorted by hash and, within a hash, by document from the largest id down.

    The first and the last hash of a part may go on in its neighbours. Their lines all come out undecided, with
    `counts` set on one line of each document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_lines, first = [], True  # lines of the hash that the last batch ended with; whether it is the part's first
        for batch in batches:
            lines = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in _SORTED])
            if not lines.shape[1]:
                continue
            before = open_lines[-1][:2, -1:] if open_lines else lines[:2, :1]
            begins = np.flatnonzero(np.diff(lines[:2], axis=1, prepend=before).any(axis=0))
            if not len(begins):
                open_lines.append(lines)
                continue
            ended = np.concatenate([*open_lines, lines[:, : begins[0]]], axis=1)
            yield _undecided(ended) if first else _dropped(ended, min_docs)
            yield _dropped(lines[:, begins[0] : begins[-1]], min_docs)
            open_lines, first = [lines[:, begins[-1] :]], False
        if open_lines:
            yield _undecided(np.concatenate(open_lines, axis=1))

    return run


def _starts(lines: np.ndarray, key: int) -> np.ndarray:
    """Which lines differ from the one before in any of the first key rows."""
    starts = np.ones(lines.shape[1], dtype=bool)
    starts[1:] = np.diff(lines[:key], axis=1).any(axis=0)
    return starts


def _batch(lines: np.ndarray, decided: bool, counts: np.ndarray) -> pa.RecordBatch:
    columns = [*map(pa.array, lines[:4]), pa.array(lines[4].astype(np.int32)), pa.array(np.full(len(counts), decided)), pa.array(counts)]
    return pa.RecordBatch.from_arrays(columns, [*_SORTED, "decided", "counts"])


def _undecided(lines: np.ndarray) -> pa.RecordBatch:
    return _batch(lines, False, _starts(lines, 3))


def _dropped(lines: np.ndarray, min_docs: int) -> pa.RecordBatch:
    """Lines of hashes that enough documents have, but for those of the first document. The hashes are there whole."""
    hash_starts, doc = _starts(lines, 2), np.cumsum(_starts(lines, 3))
    hash_number, first = np.cumsum(hash_starts) - 1, doc[hash_starts]
    n_docs = np.diff(first, append=doc[-1:] + 1)
    gone = (n_docs[hash_number] >= min_docs) & (doc > first[hash_number])
    return _batch(lines[:, gone], True, np.zeros(gone.sum(), dtype=bool))


def _bitmaps(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    pack, keep, n_dropped = zstandard.ZstdCompressor().compress, [], []
    for n_lines, gone in zip(batch.column("n_lines").to_pylist(), batch.column("gone"), strict=True):
        kept = np.ones(n_lines, dtype=bool)
        kept[gone.values.to_numpy()] = False
        n_dropped.append(n_lines - int(kept.sum()))
        keep.append(pack(np.packbits(kept).tobytes()))
    return {"n_dropped": pa.array(n_dropped, pa.int64()), "keep": pa.array(keep, pa.binary())}


def common_line_bitmaps(
    docs: DataFrame, min_docs: int = 5, min_chars: int = 40, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Which lines each document keeps when those that `min_docs` documents share stay only in the one with the largest id.

    Returns a stored table with one row per document: `rank`, its id (a null id is the smallest); `text_key`, a hash of
    its text; `n_lines`; `n_dropped`; `keep`, one bit for each line, compressed with Zstandard. Lines are compared
    without white space at their ends and with A to Z as a to z, and only if `min_chars` characters or more remain. The
    document that keeps a line keeps every copy of it.

    A null or empty text is one empty line. Rows with the same id count as one document, which loses nothing to itself;
    repeated rows share one bitmap. Other columns are not read. An empty table gives an empty one.
    """
    spark, folder = docs.sparkSession, new_workspace(docs.sparkSession, "common-lines")
    text = F.col(text_column).cast("string")
    rows = docs.select(row_rank(id_column).alias("rank"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    hashed = "n_lines long, lines array<struct<high: long, low: long, position: int>>"
    with_arrays(rows, _line_hashes(min_chars), hashed, drop=("text",)).write.parquet(f"{folder}/hashes")
    stored = spark.read.parquet(f"{folder}/hashes")

    total = stored.agg(F.sum(F.size("lines"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // PART_LINES + 1)
    order = ("high", "low", F.desc("rank"))  # with the document in it, a line of very many documents spreads over parts
    (
        stored.select("rank", "text_key", F.inline("lines")).select(*_SORTED)
        .repartitionByRange(parts, *order).sortWithinPartitions(*order, "text_key", "position")
        .mapInArrow(_decide(min_docs), "high long, low long, rank long, text_key long, position int, decided boolean, counts boolean")
        .write.parquet(f"{folder}/sorted")
    )
    found = spark.read.parquet(f"{folder}/sorted")
    across = (  # two hashes of each part at most
        found.where("not decided").groupBy("high", "low").agg(F.count_if("counts").alias("n_docs"), F.max("rank").alias("keeper"))
        .where(F.col("n_docs") >= min_docs).drop("n_docs")
    )
    gone = found.where("decided").select("rank", "text_key", "position").unionAll(
        found.where("not decided").join(F.broadcast(across), ["high", "low"]).where("rank < keeper").select("rank", "text_key", "position")
    )
    nothing = F.lit(None)
    per_doc = (
        stored.select("rank", "text_key", "n_lines", nothing.cast("int").alias("position"))
        .unionAll(gone.select("rank", "text_key", nothing.cast("long"), "position"))
        .groupBy("rank", "text_key").agg(F.max("n_lines").alias("n_lines"), F.collect_list("position").alias("gone"))
    )
    with_arrays(per_doc, _bitmaps, "n_dropped long, keep binary", drop=("gone",)).write.parquet(f"{folder}/bitmaps")
    return spark.read.parquet(f"{folder}/bitmaps")


def _kept_texts(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    unpack, n_lines, n_dropped, texts = zstandard.ZstdDecompressor().decompress, [], [], []
    for value, keep in zip(batch.column("text"), batch.column("keep").to_pylist(), strict=True):
        text = value.as_py() or ""
        n = text.count("\n") + 1
        if keep is not None:
            kept = np.unpackbits(np.frombuffer(unpack(keep), dtype=np.uint8), count=n).tolist()
            lines = [line for line, stays in zip(text.split("\n"), kept, strict=True) if stays]
            text = "\n".join(lines)
        n_lines.append(n)
        n_dropped.append(0 if keep is None else n - len(lines))
        texts.append(text)
    return {"n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64()), "kept_text": pa.array(texts, pa.string())}


def keep_lines(docs: DataFrame, bitmaps: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's id, `n_lines`, `n_dropped` and `kept_text`, the lines that its bitmap keeps, joined as they were.

    Only documents that lose lines need their bitmap. If few do, the texts don't cross the network.
    """
    text = F.col(text_column).cast("string")
    rows = docs.select(F.col(id_column).alias("id"), row_rank(id_column).alias("rank"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    losing = bitmaps.where("n_dropped > 0").select("rank", "text_key", "keep")
    kept = with_arrays(
        rows.join(losing, ["rank", "text_key"], "left").select("id", "text", "keep"), _kept_texts,
        "n_lines long, n_dropped long, kept_text string", drop=("text", "keep"),
    )
    return kept.withColumnRenamed("id", id_column)
