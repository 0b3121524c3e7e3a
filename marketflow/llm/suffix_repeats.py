"""Removal of byte strings that occur more than once in a corpus, by suffix sorting.

A string of `size` bytes is a window. Each window names an anchor, the smallest hash of the shorter strings inside it,
so equal windows have equal anchors. Stretches of windows with one anchor are the pieces that Spark brings together by
anchor. Each group of pieces gets a suffix array, built in two stages: only suffixes that are smaller than their
successors are sorted directly, and one scan over the buckets of first bytes puts the others in place. Neighbours in
the array with a common prefix of `size` bytes are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketflow.llm.rows import compressed, fresh, packed, ranges, row_rank, uncompressed, unpacked, with_arrays
from marketflow.llm.words import mix, sliding_minimum, text_chunks
from marketflow.sources.tables import new_workspace

#: Bytes hashed at a time, and bytes of pieces in one suffix array.
CHUNK, GROUP = 1 << 20, 1 << 20
#: Different pieces of one anchor that share a suffix array. Where there are more, Spark counts their windows.
CROWD = 2_000

_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)


class _Hashes:
    """Hash of any stretch of bytes by differences of running sums."""

    def __init__(self, data: np.ndarray) -> None:
        power = np.full(len(data) + 1, _BASE, dtype=np.uint64)
        power[0] = 1
        power = np.cumprod(power, dtype=np.uint64)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_SYMBOLS[data] * power[:-1], dtype=np.uint64, out=self.sums[1:])
        power = np.full(len(data) + 1, _INVERSE, dtype=np.uint64)
        power[0] = 1
        self.back = np.cumprod(power, dtype=np.uint64)

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.back[start])


def _stretches(size: int):
    """Stretches of windows with one anchor, and a hash of their bytes; `twice` where the anchor stands at several places in a stretch."""
    gram = max(1, size // 5)
    width = size - gram + 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank, key = batch.column("rank").to_numpy(), batch.column("text_key").to_numpy()
            for first, end, data, offsets in text_chunks(batch.column("text"), CHUNK):
                if len(data) < size:
                    continue
                hashes = _Hashes(data)
                grams = hashes.of(np.arange(len(data) - gram + 1), gram)
                anchor = sliding_minimum(grams, width)
                text = np.repeat(np.arange(end - first), np.diff(offsets))[: len(anchor)]
                inside = np.arange(len(anchor)) + size <= offsets[text + 1]
                # a gram is chosen if it is the largest among the minima of the windows that hold it
                highest = ~sliding_minimum(~np.concatenate([np.zeros(width - 1, np.uint64), anchor, np.zeros(width - 1, np.uint64)]), width)
                chosen = np.flatnonzero(highest == grams)
                again = chosen[:-1][(grams[chosen[1:]] == grams[chosen[:-1]]) & (np.diff(chosen) <= width)]
                new = np.ones(len(anchor), dtype=bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
                at = np.flatnonzero(new)
                n = np.diff(np.append(at, len(anchor)))
                twice = np.zeros(len(at), dtype=bool)
                for shift in (0, width - 1):  # the stretches that hold the first of two equal anchors
                    twice[np.searchsorted(at, np.maximum(again - shift, 0), side="right") - 1] = True
                twice |= n > width
                at, n, twice = at[inside[at]], n[inside[at]], twice[inside[at]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchor[at].view(np.int64)), pa.array(hashes.of(at, n + size - 1).view(np.int64)), pa.array(rank[first + text[at]]), pa.array(key[first + text[at]]),
                    pa.array((at - offsets[text[at]]).astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(twice),
                ], ["anchor", "content", "rank", "text_key", "first", "n", "twice"])

    return work


def _pieces(size: int):
    """Content hash and bytes of each listed stretch, and a hash of its place."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            batch = whole.filter(whole.column("runs").is_valid())
            texts, runs = uncompressed(batch.column("packed")), batch.column("runs")
            document = mix(batch.column("rank").to_numpy().astype(np.uint64) * np.uint64(_BASE) + batch.column("text_key").to_numpy().astype(np.uint64))
            counts = runs.value_lengths().to_numpy().astype(np.int64)
            anchor, start, n = (runs.flatten().field(i).to_numpy() for i in range(3))
            at = np.concatenate([[0], np.cumsum(counts)])
            for first, end, data, offsets in text_chunks(texts, CHUNK):
                mine = slice(at[first], at[end])
                text = np.repeat(np.arange(first, end), counts[first:end])
                begin, length = offsets[text - first] + start[mine], n[mine].astype(np.int64) + size - 1
                raw = data.tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchor[mine]), pa.array(_Hashes(data).of(begin, length).view(np.int64)),
                    pa.array(mix(document[text] + start[mine].astype(np.uint64)).view(np.int64)),
                    pa.array([raw[a : a + m] for a, m in zip(begin.tolist(), length.tolist(), strict=True)], pa.binary()),
                ], ["anchor", "content", "place", "bytes"])

    return work


def _eight(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as a number that sorts like them."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(shape=(len(data),), dtype=">u8", buffer=padded, strides=(1,))


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of a byte array in order of their first `depth` bytes; equal ones in any order.

    The last byte must be 0.
    """
    n = len(symbols)
    change = np.flatnonzero(np.diff(symbols)) + 1
    following = np.searchsorted(change, np.arange(n), side="right")
    rises = np.append(symbols, 0)[np.append(change, n)[following]] > symbols
    rises[change[-1] if len(change) else 0 :] = True  # the end is sorted directly
    direct, eight = np.flatnonzero(rises), _eight(symbols)
    # sort by eight bytes at a time, going on only with those that are still equal
    group, done = np.zeros(len(direct), dtype=np.int64), 0
    todo = np.arange(len(direct))
    while len(todo) and done < depth:
        place = direct[todo] + done
        key = np.where(place < n, eight[np.minimum(place, n - 1)], 0).astype(np.uint64)
        order = np.lexsort((key, group[todo]))
        members, key = direct[todo][order], key[order]
        old = group[todo][order]
        direct[todo] = members
        new = np.ones(len(todo), dtype=bool)
        new[1:] = (key[1:] != key[:-1]) | (old[1:] != old[:-1])
        group[todo] = todo[np.maximum.accumulate(np.where(new, np.arange(len(todo)), 0))]
        single = new & np.append(new[1:], True)
        todo, done = todo[~single], done + 8
    bounds = np.searchsorted(symbols[direct], np.arange(257))
    falling: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []

    def induce(placed: np.ndarray) -> None:
        """Suffixes that start one earlier and are larger follow in the order of their successors."""
        before = placed[placed > 0] - 1
        before = before[~rises[before]]
        first = symbols[before]
        order = np.argsort(first, kind="stable")
        cuts = np.flatnonzero(np.diff(first[order])) + 1
        for part in np.split(before[order], cuts) if len(before) else ():
            falling[symbols[part[0]]].append(part)

    for c in range(256):
        at = 0
        while at < len(falling[c]):  # runs of one byte add to the bucket that is being scanned
            induce(falling[c][at])
            at += 1
        out += falling[c]
        rising = direct[bounds[c] : bounds[c + 1]]
        induce(rising)
        out.append(rising)
    return np.concatenate(out)


def repeated_starts(pieces: list[bytes], size: int) -> np.ndarray:
    """Which places of the joined pieces (a zero byte after each) start a window that another place starts too."""
    data = np.frombuffer(b"\x00".join([*pieces, b""]), dtype=np.uint8)
    length = np.array([len(p) for p in pieces])
    begin = np.concatenate([[0], np.cumsum(length + 1)[:-1]])
    valid = np.zeros(len(data), dtype=bool)
    valid[ranges(begin, length - size + 1)] = True
    order = suffix_array(data, size)
    order = order[valid[order]]
    a, b, eight = order[:-1], order[1:], _eight(data)
    for at in (*range(0, size - 8, 8), size - 8):  # common prefixes of neighbours
        same = eight[a + at] == eight[b + at]
        a, b = a[same], b[same]
    found = np.zeros(len(data), dtype=bool)
    found[a] = found[b] = True
    return found


def _sort_group(size: int):
    def work(table: pa.Table) -> pa.Table:
        pieces, copies = table.column("bytes").to_pylist(), table.column("copies").to_numpy()
        found, at, spans = repeated_starts(pieces, size), 0, []
        for piece, n in zip(pieces, copies, strict=True):
            mine = found[at : at + len(piece) - size + 1] | (n > 1)
            change = np.flatnonzero(np.diff(np.concatenate([[0], mine, [0]]).astype(np.int8))).tolist()
            spans.append([{"start": a, "n": b - a} for a, b in zip(change[::2], change[1::2], strict=True)])
            at += len(piece) + 1
        kind = pa.list_(pa.struct([("start", pa.int32()), ("n", pa.int32())]))
        return pa.table({"anchor": table.column("anchor"), "content": table.column("content"), "spans": pa.array(spans, kind)})

    return work


def _windows(size: int):
    """Every window of the pieces of crowded anchors, for Spark to count."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("anchor", "content", "copies", "bytes")]
            for anchor, content, copies, piece in zip(*columns, strict=True):
                n = len(piece) - size + 1
                hashes = _Hashes(np.frombuffer(piece, dtype=np.uint8)).of(np.arange(n), size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, anchor)), pa.array(np.full(n, content)), pa.array(np.full(n, copies)), pa.array(np.arange(n, dtype=np.int32)), pa.array(hashes.view(np.int64))],
                    ["anchor", "content", "copies", "start", "window"],
                )

    return work


def _cut(size: int):
    def work(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        kept, n_bytes, n_removed, n_spans = [], [], [], []
        for packed_text, spans in zip(batch.column("packed").to_pylist(), batch.column("spans"), strict=True):
            text = b"" if packed_text is None else uncompressed(pa.array([packed_text], pa.binary()))[0].as_py().encode()
            n_bytes.append(len(text))
            if spans.is_valid:
                start, n = (spans.values.field(i).to_numpy().astype(np.int64) for i in (0, 1))
                edge = np.zeros(len(text) + 1, dtype=np.int64)
                np.add.at(edge, start, 1)
                np.add.at(edge, start + n + size - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                n_removed.append(int(gone.sum()))
                n_spans.append(int((gone & ~np.concatenate([[False], gone[:-1]])).sum()))
                kept.append(np.frombuffer(text, dtype=np.uint8)[~gone].tobytes())
            else:
                n_removed.append(0)
                n_spans.append(0)
                kept.append(text)
        return {"n_bytes": pa.array(n_bytes, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "n_spans": pa.array(n_spans, pa.int64()), "kept_bytes": pa.array(kept, pa.binary())}

    return work


def remove_repeated_strings(docs: DataFrame, size: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut every byte covered by a string of `size` bytes that also starts anywhere else, in the same text or another.

    Returns all columns of docs but the text, and `n_bytes`, `n_removed`, `n_spans` (maximal removed runs) and
    `kept_bytes`, the UTF-8 bytes that are left; a cut may fall inside a character. Matches don't cross texts and are
    judged on the input. These columns get an underscore behind if docs has such a column. A null text is empty. Repeated rows (same id and text) count as one text. `size` is at least 8.

    Most repeats lie in whole copies. There, all pieces of an anchor have the same hash, and no bytes are needed to tell
    that they repeat. Only pieces of anchors that come with different bytes are gathered and sorted, equal ones once. An anchor with more different pieces than fit one suffix array has its windows
    counted by Spark instead, so no task gathers all texts around a common phrase. Memory of a task grows with the longest text.
    """
    rows = docs.select(
        row_rank(id_column).alias("rank"), F.hash(text_column).alias("text_key"), F.col(text_column).alias("text"), packed(docs, text_column).alias("others"),
    )
    runs = rows.select("rank", "text_key", "text").mapInArrow(
        _stretches(size), "anchor long, content long, rank long, text_key int, first int, n int, twice boolean",
    )
    place = F.xxhash64("rank", "text_key", "first")  # repeated rows are one place
    shared = runs.groupBy("anchor").agg(
        (F.max("twice") | (F.min("content") != F.max("content"))).alias("sorting"), F.max("twice").alias("within"), (F.min(place) != F.max(place)).alias("several"),
    ).where("within or several").select("anchor", "sorting")
    folder = new_workspace(docs.sparkSession, "repeated-strings")
    runs.drop("twice").join(shared, "anchor").write.parquet(folder)
    repeated = docs.sparkSession.read.parquet(folder)
    listed = repeated.where("sorting").groupBy("rank", "text_key").agg(F.collect_list(F.struct("anchor", "first", "n")).alias("runs"))
    texts = with_arrays(rows, lambda batch: {"packed": compressed(batch.column("text"))}, "packed binary", drop=("text",))
    placed = texts.select("rank", "text_key", "packed").join(listed, ["rank", "text_key"])
    pieces = placed.mapInArrow(_pieces(size), "anchor long, content long, place long, bytes binary").groupBy("anchor", "content").agg(
        F.when(F.min("place") != F.max("place"), 2).otherwise(1).cast("long").alias("copies"), F.first("bytes").alias("bytes"),
    ).checkpoint()
    crowded = pieces.groupBy("anchor").agg(F.count("*").alias("pieces")).where(F.col("pieces") > CROWD)
    groups = (pieces.agg(F.sum(F.length("bytes"))).first()[0] or 0) // GROUP + 1
    sorted_spans = (
        pieces.join(crowded, "anchor", "left_anti").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups)))
        .applyInArrow(_sort_group(size), "anchor long, content long, spans array<struct<start: int, n: int>>")
    )
    windows = pieces.join(crowded.select("anchor"), "anchor").mapInArrow(_windows(size), "anchor long, content long, copies long, start int, window long")
    often = windows.groupBy("window").agg(F.sum("copies").alias("times")).where("times > 1").select("window")
    counted_spans = windows.join(often, "window").groupBy("anchor", "content").agg(F.collect_list(F.struct("start", F.lit(1).alias("n"))).alias("spans"))
    found = repeated.where("sorting").join(sorted_spans.unionAll(counted_spans).where(F.size("spans") > 0), ["anchor", "content"]).select(
        "rank", "text_key", F.transform("spans", lambda s: F.struct((s["start"] + F.col("first")).alias("start"), s["n"].alias("n"))).alias("spans"),
    )
    whole = repeated.where("not sorting").select("rank", "text_key", F.array(F.struct(F.col("first").alias("start"), "n")).alias("spans"))
    spans = found.unionAll(whole).groupBy("rank", "text_key").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    cut = with_arrays(
        texts.join(spans, ["rank", "text_key"], "left"), _cut(size), "n_bytes long, n_removed long, n_spans long, kept_bytes binary",
        drop=("rank", "text_key", "packed", "spans"),
    )
    return cut.select(*unpacked("others", docs, text_column), *(F.col(c).alias(fresh(c, docs.columns)) for c in ("n_bytes", "n_removed", "n_spans", "kept_bytes")))
