"""Drawing the documents that resemble a set of target texts, by how often both use the same words.

Words and word sequences fall into a fixed number of buckets by their CRC-32. A bucket gains weight the more often the
target uses it compared with all documents. A document's weight is the mean gain of what it holds, and Gumbel noise on
top of the weight makes taking the highest scores a weighted draw without replacement.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from tokenizers import Regex, pre_tokenizers

from marketflow.llm.rows import lists, with_arrays
from marketflow.sources.tables import new_workspace

#: Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Characters that are split at a time; bounds the memory that a very long text takes.
PIECE = 1 << 16
#: Distinct word sequences whose buckets a task remembers.
REMEMBERED = 1 << 19


def words_with_offsets(text: str, split: pre_tokenizers.PreTokenizer) -> Iterator[tuple[str, int, int]]:
    """Each word of a text with the characters where it begins and ends, a piece at a time."""
    separators, begin = re.compile(SEPARATORS), 0
    while begin < len(text):
        cut = separators.search(text, begin + PIECE)
        end = cut.start() if cut else len(text)
        for word, (first, last) in split.pre_tokenize_str(text[begin:end]):
            yield word, begin + first, begin + last
        begin = end


class Buckets(dict):
    """Bucket of each word sequence, worked out when it is first asked for."""

    def __init__(self, number: int) -> None:
        self.number = number

    def __missing__(self, feature: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[feature] = bucket = crc32(feature.encode()) % self.number
        return bucket


def _bucket_lists(longest: int, number: int) -> Callable[[pa.RecordBatch], dict[str, pa.Array]]:
    """Word count and the bucket of every run of 1 to longest words, for each text."""

    def work(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        split, buckets, n_words, found = pre_tokenizers.Split(Regex(SEPARATORS), "removed"), Buckets(number), [], []
        for value in batch.column("text"):
            text = (value.as_py() or "").encode().lower().decode()  # bytes change only A to Z
            if longest == 1:
                own = np.fromiter((buckets[word] for word, _, _ in words_with_offsets(text, split)), dtype=np.int32)
                n_words.append(len(own))
            else:
                spans = np.array([span for _, *span in words_with_offsets(text, split)], dtype=np.int64).reshape(-1, 2)
                n_words.append(len(spans))
                own = np.fromiter((
                    buckets[" ".join([text[a:b] for a, b in spans[i : i + size].tolist()])]
                    for size in range(1, longest + 1) for i in range(len(spans) - size + 1)
                ), dtype=np.int32)
            found.append(own)
        flat = np.concatenate([*found, np.zeros(0, dtype=np.int32)])
        return {"n_words": pa.array(n_words, pa.int64()), "buckets": lists(np.array([len(x) for x in found], dtype=np.int64), pa.array(flat))}

    return work


def _counts(bucketed: DataFrame, number: int) -> np.ndarray:
    """How often each bucket occurs; one number for each bucket reaches the driver."""
    counts = np.zeros(number, dtype=np.int64)
    for bucket, n in bucketed.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        counts[bucket] = n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to source frequency, each bucket counted once more than it occurs."""
    number, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (all_source + number) / ((s + 1) * (all_target + number))))
        for s, t in zip(source.tolist(), target.tolist(), strict=True)
    ], dtype=np.int64)


def _weights(gain: np.ndarray) -> Callable[[pa.RecordBatch], dict[str, pa.Array]]:
    def work(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        own = batch.column("buckets")
        n = np.diff(own.offsets.to_numpy()).astype(np.int64)
        sums = np.concatenate([[0], np.cumsum(gain[own.flatten().to_numpy()])])
        end = np.cumsum(n)
        return {"n_features": pa.array(n), "weight": pa.array((sums[end] - sums[end - n]) // np.maximum(n, 1))}

    return work


def noise(seed: str, key: Column) -> Column:
    """Thousandths of a Gumbel-distributed number that depends only on the seed and the key."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))


def _ranked(scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """Rank of the highest scores. Counts by score give where each score's ranks begin, so no task sorts everything."""
    able = scored.where(F.col("n_words") >= min_words)
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    by_score = able.groupBy("score").agg(F.count("*").alias("n"))  # scores are thousandths of small numbers: few differ
    drawn = by_score.agg(F.sum("n")).first()[0] or 0
    starts = by_score.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"))
    within = Window.partitionBy("score", "able").orderBy("id", "weight", "n_features")
    rank = F.col("before") + F.row_number().over(within)
    return (
        scored.withColumn("able", F.col("n_words") >= min_words).join(starts, "score", "left")
        .withColumn("rank", F.when(F.col("able") & (rank <= percent * drawn // 100), rank))
    )


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1, buckets: int = 10_000,
    seed: str = "2024", id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Draw a percentage of the documents, with better chances the more their words resemble those of the target.

    Returns one row per document: its id; `n_features`, its runs of 1 to `longest` words; `weight`, the floored mean gain
    of these; `score`, the weight with noise; `rank`, 1 for the highest score and null if it isn't drawn. Only documents
    of `min_words` words or more can be drawn, and the percentage is of these. Equal scores go to the smaller id.

    Words are runs of digits, ASCII letters and any characters beyond ASCII; A to Z count as a to z. A null text has no
    words and weight 0. A null id is the smallest and takes the noise of an empty one. Repeated rows count, and can be
    drawn, each for itself. Without documents the result is empty; without target words, rare words count most.
    Other columns are neither read nor returned, so they may have any names. `target` needs only the text column.

    Texts are split once. What stays of them is a stored list of buckets, from which counts and weights are taken.
    """
    work = _bucket_lists(longest, buckets)
    added = "n_words long, buckets array<int>"
    folder = new_workspace(docs.sparkSession, "target-draw")
    text = F.col(text_column).cast("string").alias("text")
    with_arrays(docs.select(F.col(id_column).alias("id"), text), work, added, drop=("text",)).write.parquet(folder)
    stored = docs.sparkSession.read.parquet(folder)
    gain = gains(_counts(stored, buckets), _counts(with_arrays(target.select(text), work, added, drop=("text",)), buckets))
    weighted = with_arrays(stored, _weights(gain), "n_features long, weight long", drop=("buckets",))
    scored = weighted.withColumn("score", F.col("weight") + noise(seed, F.col("id")))
    return _ranked(scored, percent, min_words).select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")
