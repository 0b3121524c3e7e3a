"""Vectorised word splitting and hashing over the text buffers of Arrow batches.

Texts are handled as UTF-8 bytes. A word is a maximal run of bytes outside a set of separator bytes, which
gives the same words as splitting characters as long as all separators are ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

#: Bytes of text that are hashed at a time; bounds the memory of a task. A longer text is handled alone.
CHUNK_BYTES = 4 << 20
#: Words longer than this are hashed one by one.
LONG_WORD = 64

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but digits and lower-case letters.
NOT_ALPHANUMERIC = np.ones(256, dtype=bool)
NOT_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive slices of a string array as (first row, end row, bytes, row offsets); nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


@dataclass
class Words:
    """Words of several texts: byte spans, and for each text the range of its words."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # one more entry than texts

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def split(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Words:
    """Word spans of texts that lie one after the other in data."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, np.zeros(len(offsets), dtype=np.int64))
    inside = ~separators[data]
    filled = offsets[:-1][np.diff(offsets) > 0]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[filled] = inside[filled]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends[last] = inside[last]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eight = np.ndarray(shape=(len(data),), dtype="<u8", buffer=padded, strides=(1,))
    length = words.end - words.start
    hashed = mix(length.astype(np.uint64) + np.uint64(_BASE))
    rows = np.arange(len(length))
    for at in range(0, LONG_WORD, 8):
        rows = rows[length[rows] > at]
        if not len(rows):
            return hashed
        part = eight[words.start[rows] + at] & _LOW_BYTES[np.minimum(length[rows] - at, 8)]
        hashed[rows] = mix(hashed[rows] * np.uint64(_BASE) ^ part)
    for row in rows[length[rows] > LONG_WORD]:
        hashed[row] = xxhash.xxh3_64_intdigest(data[words.start[row] : words.end[row]].tobytes())
    return hashed


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def window_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of each run of size consecutive symbols, as many as fit; the first starts at 0."""
    n = len(symbols)
    if n < size:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(symbols * _powers(_BASE, n), dtype=np.uint64, out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * _powers(_BASE_INVERSE, n - size + 1))


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Which word indexes start a window of size words that stays within its text."""
    total = int(first[-1])
    end = np.repeat(first[1:], np.diff(first))
    return np.flatnonzero(np.arange(total) + size <= end)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of width consecutive values."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[: len(out) - step], out[step:])
        done += step
    return out
