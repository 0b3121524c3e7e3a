"""Importance resampling of a corpus towards its good texts.

Labelled texts give one hashed n-gram model for each kind of text. The importance of a text is the probability that the
target model gives it, over the probability under the raw corpus, which is the mixture of all kinds. Gumbel top-k then
samples without replacement: each text adds Gumbel noise to its log importance, and the k largest sums stay.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marketflow.llm.rows import fresh, lists, with_arrays
from marketflow.llm.words import SPACES, split, text_chunks, word_hashes

#: Hash buckets of the models: the first half for words, the other for pairs of neighbours.
BUCKETS = 1 << 18
#: Odd factor that tells the first word of a pair from the second.
PAIR = np.uint64(0x9E3779B97F4A7C15)
#: A kind's model departs from the common one for a bucket only where kind and bucket clearly go together: the share of
#: the kind's documents that have the bucket lies at least so many standard deviations from the share of all documents,
#: and the correlation is at least so large. The second rule keeps weak effects out when there are many labels.
SIGNIFICANT, CORRELATED = 4.0, 0.07
#: Words of the common model that each kind's model starts from.
PRIOR_WORDS = 1000.0


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of each pair of neighbours, and bucket 0 for a word said twice; first feature of each text."""
    words = split(data, offsets, SPACES)
    hashes = word_hashes(data, words)
    buckets, used = np.zeros((len(hashes), 3), dtype=np.int64), np.ones((len(hashes), 3), dtype=bool)
    pairs = (hashes[:-1] * PAIR) ^ hashes[1:]
    buckets[:, 0] = hashes % np.uint64(BUCKETS // 2 - 1) + np.uint64(1)
    buckets[1:, 1] = (pairs ^ (pairs >> np.uint64(32))) % np.uint64(BUCKETS // 2) + np.uint64(BUCKETS // 2)
    used[1:, 2] = hashes[1:] == hashes[:-1]
    used[words.first[words.first < len(hashes)], 1:] = False
    return buckets[used], np.concatenate([[0], np.cumsum(used.sum(axis=1))])[words.first]


@dataclass
class Models:
    """Log probability of each bucket by kind, log share of each kind, and which kind is the target."""

    log_probability: np.ndarray
    log_share: np.ndarray
    target: int
    kinds: list[str]


def fit_models(
    docs: DataFrame, labels: DataFrame, target: str, max_labelled: int = 20_000, id_column: str = "doc_id", text_column: str = "text",
) -> Models:
    """Fit one model for each value of `kind` in labels (id, kind), on at most `max_labelled` labelled documents.

    Which labels count is decided by a hash of their ids. Labels without id or kind, or without a document, are
    ignored; of several labels of one document the smallest kind counts.
    """
    chosen = (
        labels.select(F.col(id_column).alias("id"), F.col("kind").cast("string").alias("kind")).dropna()
        .groupBy("id").agg(F.min("kind").alias("kind")).orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    )
    labelled = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            kinds = np.array(batch.column("kind").to_pylist(), dtype=object)
            for first, end, data, offsets in text_chunks(batch.column("text")):
                buckets, at = _features(data, offsets)
                text = np.repeat(np.arange(end - first), np.diff(at))
                for kind in set(kinds[first:end]):
                    mine = (kinds[first:end] == kind)[text]
                    total = totals.setdefault(kind, np.zeros((2, BUCKETS + 1), dtype=np.int64))
                    total[0, :-1] += np.bincount(buckets[mine], minlength=BUCKETS)
                    total[1, :-1] += np.bincount(np.unique(text[mine] * BUCKETS + buckets[mine]) % BUCKETS, minlength=BUCKETS)
                    total[1, -1] += (kinds[first:end] == kind).sum()
        for kind, total in totals.items():
            used = np.flatnonzero(total.any(axis=0))
            yield pa.RecordBatch.from_arrays(
                [pa.array([kind] * len(used), pa.string()), pa.array(used), pa.array(total[0, used]), pa.array(total[1, used])],
                ["kind", "bucket", "words", "documents"],
            )

    counts = (
        labelled.select("kind", "text").mapInArrow(count, "kind string, bucket long, words long, documents long")
        .groupBy("kind", "bucket").agg(F.sum("words").alias("words"), F.sum("documents").alias("documents")).toArrow().to_pandas()
    )
    kinds = sorted({target, *counts["kind"]})
    table = np.zeros((2, len(kinds), BUCKETS + 1))
    row = counts["kind"].map(kinds.index).to_numpy(dtype=int)
    table[0, row, counts["bucket"]], table[1, row, counts["bucket"]] = counts["words"], counts["documents"]
    words, having, size = table[0, :, :-1], table[1, :, :-1], table[1, :, -1:]
    common = (words.sum(axis=0) + 0.5) / (words.sum() + 0.5 * BUCKETS)
    share = (size + 0.5) / (size.sum() + 0.5 * len(kinds))
    expected = having.sum(axis=0) * share
    least = max(SIGNIFICANT, CORRELATED * np.sqrt(size.sum()))
    departs = np.abs(having - expected) > least * np.sqrt(expected * (1 - share) + 0.5)
    own = (words + PRIOR_WORDS * common) / (words.sum(axis=1, keepdims=True) + PRIOR_WORDS)
    return Models(np.log(np.where(departs, own, common)).astype(np.float32), np.log(share[:, 0]), kinds.index(target), kinds)


def with_log_importance(docs: DataFrame, models: Models, name: str, text_column: str = "text") -> DataFrame:
    """Add the log of target over raw probability of each text. A null or empty text has 0: it tells nothing."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def work(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        m, scores = shared.value, [np.zeros(0)]
        for _, _, data, offsets in text_chunks(batch.column(text_column)):
            buckets, at = _features(data, offsets)
            relative = m.log_probability - m.log_probability[m.target]
            sums = np.concatenate([np.zeros((len(relative), 1)), np.cumsum(relative[:, buckets], axis=1, dtype=np.float64)], axis=1)
            raw = sums[:, at[1:]] - sums[:, at[:-1]] + m.log_share[:, None]
            scores.append(-np.logaddexp.reduce(raw, axis=0))
        return {name: pa.array(np.concatenate(scores))}

    return with_arrays(docs, work, f"`{name}` double")


def with_kind_probabilities(docs: DataFrame, models: Models, name: str, count: str, text_column: str = "text") -> DataFrame:
    """Add each text's probability of every kind, as an array in the order of models.kinds, and its number of words."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def work(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        m, shares, words = shared.value, [np.zeros((0, len(models.kinds)))], [np.zeros(0, dtype=np.int64)]
        for _, _, data, offsets in text_chunks(batch.column(text_column)):
            buckets, at = _features(data, offsets)
            sums = np.concatenate([np.zeros((len(m.kinds), 1)), np.cumsum(m.log_probability[:, buckets], axis=1, dtype=np.float64)], axis=1)
            raw = (sums[:, at[1:]] - sums[:, at[:-1]] + m.log_share[:, None]).T
            shares.append(np.exp(raw - np.logaddexp.reduce(raw, axis=1, keepdims=True)))
            words.append(split(data, offsets, SPACES).counts())
        table = np.concatenate(shares)
        return {name: lists(np.full(len(table), table.shape[1]), pa.array(table.ravel())), count: pa.array(np.concatenate(words))}

    return with_arrays(docs, work, f"`{name}` array<double>, `{count}` long")


def gumbel(*ids: str | Column, seed: int = 0) -> Column:
    """Standard Gumbel noise that depends on the ids and the seed alone, so that a repeated task draws it again."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*ids, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def largest(values: DataFrame, k: int, bins: int = 4096) -> float:
    """The k-th largest of the doubles in a one-column table, found by counting ever finer bins."""
    name = values.columns[0]
    low, high = values.agg(F.min(name), F.max(name)).first()
    if low is None or k <= 0:
        return float("inf")
    above = 0
    while True:
        width = (high - low) / bins
        if width <= 0 or low + width == low:
            return low
        place = F.least(F.floor((F.col(name) - low) / width), F.lit(bins - 1))
        inside = values.where(F.col(name).between(low, high)).groupBy(place.alias("bin")).agg(
            F.count("*").alias("n"), F.min(name).alias("least"), F.max(name).alias("most"),
        )
        for row in sorted(inside.collect(), key=lambda r: -r["bin"]):
            if above + row["n"] >= k:
                break
            above += row["n"]
        if above + row["n"] == k or row["least"] == row["most"]:
            return row["least"]
        low, high = row["least"], row["most"]


def resample(
    docs: DataFrame, models: Models, k: int | None = None, seed: int = 0, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Mark the k documents that Gumbel top-k draws by importance.

    Adds `log_importance` and `sampled` to all columns of docs (with an underscore behind if docs has such a column).
    By default, k is the expected number of target texts in docs: the sum over all documents of the probability that
    each belongs to the target. Documents at the threshold with equal sums, such as repeated rows, are all taken.
    """
    score, sampled = fresh("log_importance", docs.columns), fresh("sampled", docs.columns)
    scored = with_log_importance(docs, models, score, text_column)
    noisy = F.col(score) + gumbel(id_column, F.xxhash64(text_column), seed=seed)
    sums = with_log_importance(docs.select(id_column, text_column), models, score, text_column).select(noisy.alias("noisy"), score).checkpoint()
    if k is None:
        k = round(sums.agg(F.sum(F.exp(F.col(score) + float(models.log_share[models.target])))).first()[0] or 0)
    return scored.withColumn(sampled, noisy >= largest(sums.select("noisy"), k))
