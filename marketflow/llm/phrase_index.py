"""Positional inverted index over a corpus, and search for benchmark phrases in it.

The index is split by document: each row holds the postings of some thousand documents, so that lists are intersected
where they lie and nothing but matches crosses the network. It can be written as a table and searched again for every
new benchmark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketflow.llm.rows import lists, ranges, row_rank
from marketflow.llm.words import LOWER, NOT_ALPHANUMERIC, split, text_chunks, window_starts, word_hashes

#: Bytes of text in one row of the index; a longer text has a row of its own.
SHARD_BYTES = 2 << 20

_INDEX = """ranks array<long>, text_keys array<int>, first_word array<int>,
    terms binary, term_counts binary, positions binary"""
_MATCHES = "rank long, text_key int, n_words long, spans array<struct<start: int, end: int>>, items array<string>"


def _hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lower = LOWER[data]
    words = split(lower, offsets, NOT_ALPHANUMERIC)
    return word_hashes(lower, words), words.first


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Postings of every word of every text: for each term, the sorted positions where it stands.

    Words are runs of letters and digits; A-Z match a-z, and characters outside ASCII count as letters. A null text
    has no words. A null id counts as smaller than all others; repeated ids are kept apart by their texts.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text"), SHARD_BYTES):
                hashes, starts = _hashed_words(data, offsets)
                order = np.argsort(hashes, kind="stable")
                terms, counts = np.unique(hashes[order], return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    lists([end - first], batch.column("rank")[first:end]), lists([end - first], batch.column("text_key")[first:end]),
                    lists([len(starts)], pa.array(starts.astype(np.int32))),
                    pa.array([terms.tobytes()]), pa.array([counts.astype(np.int32).tobytes()]),
                    pa.array([order.astype(np.int32).tobytes()]),
                ], ["ranks", "text_keys", "first_word", "terms", "term_counts", "positions"])

    texts = docs.select(row_rank(id_column).alias("rank"), F.hash(text_column).alias("text_key"), F.col(text_column).alias("text"))
    return texts.mapInArrow(work, _INDEX)


@dataclass
class Phrases:
    """Phrases as slices of one array of word hashes, and the item that each belongs to."""

    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    names: list[str]


def _phrases(names: list[str], texts: list[str], size: int) -> Phrases:
    (_, _, data, offsets), = text_chunks(pa.array(texts, pa.string()), 1 << 40)
    words, first = _hashed_words(data, offsets)
    n = np.diff(first)
    short = np.flatnonzero((n > 0) & (n < size))
    full = window_starts(first, size)
    start = np.concatenate([full, first[short]])
    item = np.searchsorted(first, start, side="right") - 1
    return Phrases(words, start, np.minimum(n[item], size), item, names)


def phrase_blocks(items: DataFrame, size: int, id_column: str, text_column: str, block_chars: int) -> Iterable[Phrases]:
    """Every run of size words of each item (the whole item if it is shorter), in blocks of bounded size."""
    names, texts, chars = [], [], 0
    for name, text in items.select(F.col(id_column).cast("string"), text_column).where(F.col(text_column).isNotNull()).toLocalIterator():
        names.append(name or "")
        texts.append(text)
        chars += len(text)
        if chars >= block_chars:
            yield _phrases(names, texts, size)
            names, texts, chars = [], [], 0
    if names:
        yield _phrases(names, texts, size)


def _search(phrases: Phrases | None, slop: int):
    """Spans and items found in each document of each index row."""

    def find(terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, first: np.ndarray):
        """Phrase number, first and last matched position of each match."""
        at = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        postings = np.repeat(np.arange(len(terms), dtype=np.int64) << 32, counts) | positions
        term = np.minimum(np.searchsorted(terms, phrases.words), max(0, len(terms) - 1))
        frequency = np.where(terms[term] == phrases.words, counts[term].astype(np.int64), 0) if len(terms) else np.zeros(len(phrases.words), int)
        # frequencies of each phrase's words, padded behind its end so that padding sorts last
        place = np.arange(phrases.length.max(initial=1))
        inside = place < phrases.length[:, None]
        table = np.where(inside, frequency[np.minimum(phrases.start[:, None] + place, len(frequency) - 1)], 1 << 40)
        alive = np.flatnonzero((table > 0).all(axis=1))
        by_rarity = np.argsort(table[alive], axis=1, kind="stable")
        rarest = term[phrases.start[alive] + by_rarity[:, 0]]
        match = np.repeat(np.arange(len(alive)), counts[rarest])
        begin = positions[ranges(at[rarest], counts[rarest].astype(np.int64))].astype(np.int64)
        doc = np.searchsorted(first, begin, side="right") - 1
        low, high = begin.copy(), begin.copy()
        begin -= by_rarity[match, 0]
        for k in range(1, len(place)):
            offset = by_rarity[match, k]
            more = offset < phrases.length[alive[match]]
            wanted = begin + offset
            least, most = np.maximum(wanted - slop, first[doc]), np.minimum(wanted + slop, first[doc + 1] - 1)
            key = term[np.minimum(phrases.start[alive[match]] + offset, len(term) - 1)].astype(np.int64) << 32
            found = np.searchsorted(postings, key | np.maximum(least, 0))
            value = postings[np.minimum(found, len(postings) - 1)]
            hit = (found < len(postings)) & (least <= most) & (value <= (key | np.maximum(most, 0)))
            where = value & 0xFFFFFFFF
            low, high = np.where(more & hit, np.minimum(low, where), low), np.where(more & hit, np.maximum(high, where), high)
            keep = hit | ~more
            match, begin, doc, low, high = match[keep], begin[keep], doc[keep], low[keep], high[keep]
            if not len(match):
                break
        return alive[match], doc, low, high

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ranks, keys, first = (batch.column(c)[i].values for c in ("ranks", "text_keys", "first_word"))
                first = first.to_numpy().astype(np.int64)
                terms, counts, positions = (
                    np.frombuffer(batch.column(c)[i].as_py(), dtype=kind)
                    for c, kind in (("terms", np.uint64), ("term_counts", np.int32), ("positions", np.int32))
                )
                n = len(first) - 1
                spans, items = [[] for _ in range(n)], [set() for _ in range(n)]
                if phrases is not None and len(phrases.start) and len(terms):
                    phrase, doc, low, high = find(terms, counts, positions, first)
                    edge = np.zeros(first[-1] + 1, dtype=np.int64)
                    np.add.at(edge, low, 1)
                    np.add.at(edge, high + 1, -1)
                    hit = (np.cumsum(edge) > 0)[:-1]
                    for d in np.unique(doc):
                        mine = np.concatenate([[False], hit[first[d] : first[d + 1]], [False]]).astype(np.int8)
                        change = np.flatnonzero(np.diff(mine))
                        spans[d] = [{"start": a, "end": b} for a, b in zip(change[::2].tolist(), change[1::2].tolist(), strict=True)]
                    for d, item in np.unique(np.stack([doc, phrases.item[phrase]]), axis=1).T.tolist():
                        items[d].add(phrases.names[item])
                yield pa.RecordBatch.from_arrays([
                    ranks, keys, pa.array(np.diff(first)), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                ], ["rank", "text_key", "n_words", "spans", "items"])

    return work


def find_phrases(
    index: DataFrame, items: DataFrame, size: int = 10, slop: int = 0, id_column: str = "item_id",
    text_column: str = "text", block_chars: int = 4_000_000,
) -> DataFrame:
    """Search an index for every run of `size` words of each item; an item with fewer words is searched as a whole.

    With slop 0 a match is the exact phrase. Otherwise each word may stand up to `slop` places from where the phrase
    has it, counted from the phrase's rarest word. Lists are intersected from the rarest word on.

    Returns one row per document: `rank` (its id), `text_key`, `n_words`; `spans`, maximal intervals of matched word
    positions; `items`, the matched items' ids as sorted strings. Null items and items without words match nothing.

    Items are read `block_chars` characters at a time, with one pass over the index for each block, so neither the
    driver nor a task ever holds a large benchmark whole.
    """
    passes = [index.mapInArrow(_search(block, slop), _MATCHES) for block in phrase_blocks(items, size, id_column, text_column, block_chars)]
    found = reduce(DataFrame.unionAll, passes or [index.mapInArrow(_search(None, slop), _MATCHES)])
    if len(passes) < 2:
        return found
    merged = F.aggregate(
        F.array_sort(F.flatten(F.collect_list("spans"))), F.expr("cast(array() as array<struct<start: int, end: int>>)"),
        lambda done, span: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= span["start"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], span["end"]).alias("end"),
            ))),
        ).otherwise(F.concat(done, F.array(span))),
    )
    return found.groupBy("rank", "text_key").agg(
        F.max("n_words").alias("n_words"), merged.alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
