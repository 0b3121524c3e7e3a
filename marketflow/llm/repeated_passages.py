"""Removal of passages that an earlier document already has.

Every run of `size` words gets a Rabin-Karp hash. Spark finds, for each hash, the smallest document id it starts in;
runs that an earlier document has are merged into maximal intervals and cut out.

Most runs occur once. To spare their shuffle, each run first names an anchor: the smallest hash of the shorter word
sequences inside it. Equal runs have equal anchors, so a run whose anchor occurs in one document only can't repeat,
and only the others are counted. This drops no repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketflow.llm.rows import fresh, lists, packed, ranges, row_rank, unpacked, with_arrays
from marketflow.llm.words import SPACES, sliding_minimum, split, text_chunks, window_hashes, window_starts, word_hashes


def _anchor_runs(size: int):
    """For each text, stretches of consecutive windows that share an anchor."""
    gram = max(1, size * 2 // 5)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank, key = (batch.column(c).to_numpy() for c in ("rank", "text_key"))
            for first, end, data, offsets in text_chunks(batch.column("text")):
                words = split(data, offsets, SPACES)
                starts = window_starts(words.first, size)
                if not len(starts):
                    continue
                anchor = sliding_minimum(window_hashes(word_hashes(data, words), gram), size - gram + 1)[starts]
                text = np.searchsorted(words.first, starts, side="right") - 1
                new = np.ones(len(starts), dtype=bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
                at = np.flatnonzero(new)
                row = first + text[at]
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchor[at].view(np.int64)), pa.array(rank[row]), pa.array(key[row]),
                    pa.array((starts[at] - words.first[text[at]]).astype(np.int32)),
                    pa.array(np.diff(np.append(at, len(starts))).astype(np.int32)),
                ], ["anchor", "rank", "text_key", "first", "n"])

    return work


def _window_rows(size: int):
    """Hash and place of each window in the stretches listed with a text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank, key, runs = batch.column("rank").to_numpy(), batch.column("text_key").to_numpy(), batch.column("runs")
            n_runs = runs.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            flat = runs.flatten()
            run_first, run_n = (flat.field(i).to_numpy().astype(np.int64) for i in (0, 1))
            run_at = np.concatenate([[0], np.cumsum(n_runs)])
            for first, end, data, offsets in text_chunks(batch.column("text")):
                mine = slice(run_at[first], run_at[end])
                if mine.start == mine.stop:
                    continue
                words = split(data, offsets, SPACES)
                hashes = window_hashes(word_hashes(data, words), size)
                text = np.repeat(np.arange(end - first), n_runs[first:end])
                place = ranges(run_first[mine], run_n[mine])
                text = np.repeat(text, run_n[mine])
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes[words.first[text] + place].view(np.int64)), pa.array(rank[first + text]),
                    pa.array(key[first + text]), pa.array(place.astype(np.int32)),
                ], ["window", "rank", "text_key", "place"])

    return work


def _cut(size: int, joined_by: str | None):
    def work(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        places = batch.column("places")
        n_places = places.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        flat, place_at = places.flatten().to_numpy(), np.concatenate([[0], np.cumsum(n_places)])
        n_words, n_removed, kept, n_spans, spans = [], [], [], [], []
        for first, end, data, offsets in text_chunks(batch.column("text")):
            words = split(data, offsets, SPACES)
            edge = np.zeros(len(words.start) + 1, dtype=np.int64)
            where = np.repeat(words.first[:-1], n_places[first:end]) + flat[place_at[first] : place_at[end]]
            np.add.at(edge, where, 1)
            np.add.at(edge, where + size, -1)
            gone = np.cumsum(edge[:-1]) > 0
            total = np.concatenate([[0], np.cumsum(gone)])
            n_words.append(words.counts())
            n_removed.append(total[words.first[1:]] - total[words.first[:-1]])
            raw = data.tobytes()
            for i in range(end - first):
                a, b = words.first[i], words.first[i + 1]
                begin, stop = _runs(gone[a:b])
                n_spans.append(len(begin))
                spans.append(np.stack([begin, stop], axis=1))
                if joined_by is None:
                    if not len(begin):
                        kept.append(raw[offsets[i] : offsets[i + 1]])
                        continue
                    # a removed span takes the white space after it along
                    cut_from = words.start[a + begin]
                    cut_to = np.where(stop < b - a, words.start[np.minimum(a + stop, b - 1)], offsets[i + 1])
                    kept.append(b"".join(
                        raw[x:y] for x, y in zip([offsets[i], *cut_to], [*cut_from, offsets[i + 1]], strict=True)
                    ))
                else:
                    keep = np.flatnonzero(~gone[a:b]) + a
                    kept.append(joined_by.encode().join(
                        [raw[x:y] for x, y in zip(words.start[keep].tolist(), words.end[keep].tolist(), strict=True)]
                    ))
        joined = np.concatenate([*spans, np.zeros((0, 2), dtype=np.int64)]).astype(np.int32)
        pairs = pa.StructArray.from_arrays([pa.array(joined[:, 0]), pa.array(joined[:, 1])], ["start", "end"])
        none = [np.zeros(0, dtype=np.int64)]
        return {
            "n_words": pa.array(np.concatenate(n_words or none)), "n_removed": pa.array(np.concatenate(n_removed or none)),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
            "removed_spans": lists(np.array(n_spans, dtype=np.int64), pairs),
        }

    return work


def _runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of true values."""
    change = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return change[::2], change[1::2]


def remove_repeated_passages(
    docs: DataFrame, size: int = 50, id_column: str = "doc_id", text_column: str = "text", joined_by: str | None = None,
) -> DataFrame:
    """Cut every word covered by a run of `size` words that also starts in a document with a smaller id.

    Returns all columns of docs but the text, and: `n_words`, `n_removed`; `removed_spans`, maximal intervals of word
    indexes; `kept_text`, the text without these words. White space stays as it was unless `joined_by` gives what to
    put between the kept words. Words are separated by ASCII white space. Runs are judged on the input, not on what
    is left.

    A null text counts as empty and gives an empty `kept_text`. A null id counts as smaller than all others. Rows
    with the same id don't remove anything from each other, so a repeated row stays as it is. Texts under `size`
    words lose nothing. Other columns may have any names and values; an added column whose name docs has already gets
    an underscore behind.

    Window hashes have 64 bits. Documents cross the network once, and about a tenth as many anchors as words.
    """
    rows = docs.select(
        row_rank(id_column).alias("rank"), F.hash(text_column).alias("text_key"), F.col(text_column).alias("text"),
        packed(docs, text_column).alias("others"),
    )
    texts = rows.select("rank", "text_key", "text")
    runs = texts.mapInArrow(_anchor_runs(size), "anchor long, rank long, text_key int, first int, n int")
    shared = runs.groupBy("anchor").agg(F.min("rank").alias("low"), F.max("rank").alias("high")).where("low < high")
    stretches = (
        runs.join(shared.select("anchor"), "anchor")
        .groupBy("rank", "text_key").agg(F.collect_list(F.struct("first", "n")).alias("runs"))
    )
    windows = (  # takes the same columns of rows as the last join does, so that both read one exchange
        rows.join(stretches, ["rank", "text_key"], "left")
        .select("rank", "text_key", F.when(F.col("runs").isNotNull(), F.col("text")).alias("text"), "runs", "others")
        .mapInArrow(_window_rows(size), "window long, rank long, text_key int, place int")
    )
    origin = windows.groupBy("window").agg(F.min("rank").alias("origin"))
    places = (
        windows.join(origin, "window").where("rank > origin")
        .groupBy("rank", "text_key").agg(F.collect_list("place").alias("places"))
    )
    cut = with_arrays(
        rows.join(places, ["rank", "text_key"], "left"), _cut(size, joined_by),
        "n_words long, n_removed long, kept_text string, removed_spans array<struct<start: int, end: int>>",
        drop=("rank", "text_key", "text", "places"),
    )
    return cut.select(*unpacked("others", docs, text_column), *(F.col(c).alias(fresh(c, docs.columns)) for c in ("n_words", "n_removed", "kept_text", "removed_spans")))
