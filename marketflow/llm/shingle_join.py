"""Similarity join of documents on the Jaccard similarity of their word n-gram sets.

Prefix filtering: put all n-grams in one global order. If two sets are similar enough, the first n-gram that they share
lies near the start of both. So only documents with a common n-gram in their prefixes can match. This holds for any
order, and the join asks for it under several orders at once, which leaves few pairs for the exact comparison.

Each order puts rare n-grams first. An n-gram that only one document has uses up that document's prefix without ever
leading to a pair, so most documents without a partner drop out before any pair is formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marketflow.llm.components import components
from marketflow.llm.rows import compressed, lists, ranges, row_rank, uncompressed, with_arrays
from marketflow.llm.words import LOWER, SPACES, mix, split, text_chunks, window_hashes, window_starts, word_hashes
from marketflow.sources.tables import new_workspace

#: Bytes of text whose n-grams are sorted at a time; a task needs about thirty times as much memory.
SORTED_BYTES = 1 << 20
#: Global orders that must all bring a pair together.
ORDERS = 3
#: Two ranges of hashes, [0, COUNTED) and [COUNTED, 2 * COUNTED), hold the n-grams that come first in every order.
#: Only their frequencies are counted. Each has a quarter of all n-grams.
COUNTED = np.uint64(1 << 62)
#: Times that each bucket compares its members with one of them, before the pairs left between groups are compared.
PIVOTS = 2


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For slices of texts: first row, end row, and the sorted distinct shingles as (row in slice, hash)."""
    for first, end, data, offsets in text_chunks(texts, SORTED_BYTES):
        lower = LOWER[data]
        words = split(lower, offsets, SPACES)
        hashes = word_hashes(lower, words)
        starts = window_starts(words.first, size)
        text = np.searchsorted(words.first, starts, side="right") - 1
        shingles = window_hashes(hashes, size)[starts]
        counts = words.counts()
        for n in range(1, size):  # texts too short for a window are one shingle
            short = np.flatnonzero(counts == n)
            if len(short):
                text = np.concatenate([text, short])
                shingles = np.concatenate([shingles, mix(window_hashes(hashes, n)[words.first[short]] + np.uint64(n))])
        order = np.lexsort((shingles, text))
        text, shingles = text[order], shingles[order]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
        yield first, end, text[new], shingles[new]


def _measure(size: int):
    """Size and fingerprint of each set, and how many of its n-grams lie in either counted range."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, text, shingles in shingle_sets(batch.column("text"), size):
                at = np.searchsorted(text, np.arange(end - first + 1))
                sums = [mix(shingles + np.uint64(k)) for k in (1, 2)] + [shingles < COUNTED, (shingles >= COUNTED) & (shingles < 2 * COUNTED)]
                total = [np.concatenate([[0], np.cumsum(x.astype(np.uint64), dtype=np.uint64)]).astype(np.uint64) for x in sums]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("rank")[first:end], pa.array(np.diff(at))] + [pa.array((t[at[1:]] - t[at[:-1]]).view(np.int64)) for t in total],
                    ["rank", "n", "h1", "h2", "n_low", "n_high"],
                )

    return work


def _shingles(size: int, percent: int, low: bool):
    """Each set's n-grams in the low or the high counted range; with the low ones more where the prefix is longer."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text") if "text" in batch.schema.names else uncompressed(batch.column("packed"))
            for first, end, text, shingles in shingle_sets(texts, size):
                at = np.searchsorted(text, np.arange(end - first + 1))
                n, below, twice = np.diff(at), *(np.concatenate([[0], np.cumsum(shingles < k * COUNTED)]) for k in (1, 2))
                below, twice = below[at[1:]] - below[at[:-1]], twice[at[1:]] - twice[at[:-1]]
                prefix = n - -(-n * percent // 100) + 1
                start, take = (at[:-1], np.where(n > 0, np.maximum(below, prefix), 0)) if low else (at[:-1] + below, twice - below)
                yield pa.RecordBatch.from_arrays([
                    pa.array(shingles[ranges(start, take)].view(np.int64)),
                    pa.array(np.repeat(batch.column("rank")[first:end].to_numpy(), take)),
                ], ["shingle", "rank"])

    return work


def _prefixes(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """The first `room` counted n-grams of each set under every order, and the later ones; orders differ where frequencies tie."""
    counted, later = batch.column("counted"), batch.column("later")
    n, n_later = (c.value_lengths().to_numpy().astype(np.int64) for c in (counted, later))
    rows, room = np.arange(batch.num_rows), np.minimum(batch.column("room").to_numpy(), n)
    frequency, shingle = (counted.flatten().field(i).to_numpy() for i in (0, 1))
    row = np.repeat(rows, n)
    in_rows = np.argsort(np.concatenate([np.repeat(rows, room), np.repeat(rows, n_later)]), kind="stable")
    prefixes = {}
    for k in range(ORDERS):
        order = np.lexsort((mix(shingle.view(np.uint64) + np.uint64(k)), frequency, row))
        first = shingle[order[ranges(np.cumsum(n) - n, room)]]
        prefix = np.concatenate([first, later.flatten().to_numpy()])[in_rows]
        prefixes[f"prefix_{k}"] = lists(room + n_later, pa.array(prefix.astype(np.int32) if k else prefix))
    return prefixes


def _all_shingles(size: int):
    """All n-grams of each set."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, text, shingles in shingle_sets(uncompressed(batch.column("packed")), size):
                yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), batch.column("rank")[first:end].take(pa.array(text))], ["shingle", "rank"])

    return work


def _own(shingles: DataFrame) -> DataFrame:
    """How many n-grams each document has that no other has; documents without any are left out."""
    single = shingles.groupBy("shingle").agg(F.count("*").alias("frequency"), F.min("rank").alias("rank")).where("frequency = 1")
    return single.groupBy("rank").agg(F.count("*").alias("own"))


def _band_width(n: Column) -> Column:
    """Sizes fall into bands of equal width between powers of two; a band spans at most a sixteenth of its sizes."""
    return F.pow(F.lit(2), F.greatest(F.length(F.bin(n)) - 5, F.lit(0))).cast("long")


def _band(n: Column) -> Column:
    """The smallest size in the same band."""
    return n - n % _band_width(n)


def _similar(size: int, percent: int):
    """Of pairs of texts, those whose sets reach the similarity."""

    def counts(texts: pa.Array):
        rows, found = [], []
        for first, _, text, shingles in shingle_sets(texts, size):
            rows.append(text + first)
            found.append(shingles)
        return np.concatenate(rows), np.concatenate(found)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                (row_a, a), (row_b, b) = counts(uncompressed(batch.column("packed_a"))), counts(uncompressed(batch.column("packed_b")))
                row, both = np.concatenate([row_a, row_b]), np.concatenate([a, b])
                order = np.lexsort((both, row))
                row, both = row[order], both[order]
                common = np.bincount(row[1:][(row[1:] == row[:-1]) & (both[1:] == both[:-1])], minlength=batch.num_rows)
                union = np.bincount(row, minlength=batch.num_rows) - common
                linked = pa.array((100 * common >= percent * union) & (union > 0))
                yield batch.select(["a", "b"]).filter(linked)

    return work


def similar_documents(
    docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Group documents that chains of similar pairs connect.

    Two documents are linked when the Jaccard similarity of their sets of `size`-word sequences is at least `percent`
    hundredths. Words are separated by ASCII white space, and A-Z match a-z. A text with fewer words has its whole
    word sequence as its only element. Null texts and texts without words link with nothing.

    Returns `rank` (the id; a null id counts as the smallest), `n_shingles` and `component`, the smallest id
    reachable by links. Ids identify documents: repeated rows stay in one group.

    Equal sets are joined by their fingerprints. Within a bucket of documents that share an n-gram, all are first
    compared with one member, the pivot, so a group of thousands of near copies needs thousands of comparisons, not
    millions. The first pivot is the member with the fewest n-grams of its own, which is the closest to an original that
    all others were made from. Documents of a bucket that are then still in different groups differ from the pivot in
    many n-grams, and get new buckets in which these come first. So only those that differ in the same way meet again.
    All pairs that meet are compared, so no link is lost.
    """
    spark, workspace = docs.sparkSession, new_workspace(docs.sparkSession, "similar_documents")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{workspace}/{name}")
        return spark.read.parquet(f"{workspace}/{name}")

    texts = docs.select(row_rank(id_column).alias("rank"), F.col(text_column).alias("text"))
    sets = texts.mapInArrow(_measure(size), "rank long, n long, h1 long, h2 long, n_low long, n_high long").checkpoint()
    classes = sets.where("n > 0").groupBy("h1", "h2").agg(F.min("rank").alias("first"))
    members = sets.join(classes.select(F.col("first").alias("rank")), "rank", "left_semi").dropDuplicates(["rank"])
    #: N-grams that may come before the first shared one.
    spare = F.col("n") - F.ceil(F.col("n") * percent / 100)

    def shared(shingles: DataFrame) -> DataFrame:
        return shingles.join(shingles.groupBy("shingle").agg(F.count("*").alias("frequency")).where("frequency > 1"), "shingle")

    # documents stay while the n-grams that no other has, which come first in every order, leave room in the prefix
    high = _own(texts.mapInArrow(_shingles(size, percent, low=False), "shingle long, rank long"))
    staying = members.join(high, "rank", "left").select("rank", "n", "n_low", F.coalesce("own", F.lit(0)).alias("alone")).where(F.col("alone") <= spare)
    packed = with_arrays(texts, lambda batch: {"packed": compressed(batch.column("text"))}, "packed binary", drop=("text",))
    likely = stored(packed.join(staying, "rank"), "likely")

    is_low = F.col("shingle").between(0, int(COUNTED) - 1)
    low = shared(likely.select("rank", "packed").mapInArrow(_shingles(size, percent, low=True), "shingle long, rank long")).groupBy("rank").agg(
        F.collect_list(F.when(is_low, F.struct("frequency", "shingle"))).alias("counted"),
        F.collect_list(F.when(~is_low, F.col("shingle"))).alias("later"),
    )
    own = F.col("alone") + F.col("n_low") - F.size("counted")
    room = F.greatest(spare + 1 - own, F.lit(0)).cast("int")

    lists_of = likely.join(low, "rank").select("rank", "n", own.alias("own"), "packed", "counted", "later", room.alias("room"))
    of_orders = ", ".join(f"prefix_{k} array<{'int' if k else 'long'}>" for k in range(ORDERS))
    chosen = stored(with_arrays(lists_of, _prefixes, of_orders, drop=("counted", "later", "room")).where(F.size("prefix_0") > 0), "chosen")
    candidates, packed_texts = chosen.drop("prefix_0", "own", "packed"), chosen.select("rank", "packed")
    # of n-grams that the same documents have in their prefixes, one makes a bucket
    entries = chosen.select("rank", "own", F.explode("prefix_0").alias("shingle"))
    alike = entries.groupBy("shingle").agg(F.count("*").alias("size"), *(F.sum(F.xxhash64("rank", F.lit(k)) % (1 << 40)).alias(f"sum_{k}") for k in (0, 1)))
    kept = alike.where("size > 1").groupBy("size", "sum_0", "sum_1").agg(F.min("shingle").alias("shingle"))
    buckets = stored(entries.join(kept.select("shingle"), "shingle"), "buckets")

    def compared(pairs: DataFrame) -> DataFrame:
        """Links among pairs that pass the size filter and all orders."""
        sides = [candidates.select([F.col(c).alias(f"{c}_{side}") for c in candidates.columns]) for side in "ab"]
        overlap = [F.arrays_overlap(f"prefix_{k}_a", f"prefix_{k}_b") for k in range(1, ORDERS)]
        joined = pairs.distinct().join(sides[0], F.col("a") == F.col("rank_a")).join(sides[1], F.col("b") == F.col("rank_b"))
        near = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
        for condition in (near, *overlap):
            joined = joined.where(condition)
        for side in "ab":
            joined = joined.join(packed_texts.select(F.col("rank").alias(side), F.col("packed").alias(f"packed_{side}")), side)
        return joined.select("a", "b", "packed_a", "packed_b").mapInArrow(_similar(size, percent), "a long, b long")

    def placed(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Members of buckets with several groups, and of them those outside their bucket's largest group."""
        now = buckets.join(groups, F.col("rank") == F.col("id"), "left").select("shingle", "rank", "own", F.coalesce("component", "rank").alias("group"))
        order = (F.lit(0) if tried else F.col("own")).cast("long").alias("own"), F.xxhash64("rank", F.lit(tried)).alias("chance"), "rank"
        by_group = now.groupBy("shingle", "group").agg(F.count("*").alias("size"), F.min(F.struct(*order)).alias("pivot"))
        several = by_group.groupBy("shingle").agg(
            F.count("*").alias("groups"),
            F.max_by(F.struct("group", F.col("pivot.rank").alias("pivot")), F.struct("size", -F.col("pivot.own"), "group")).alias("largest"),
        ).where("groups > 1")
        members = now.join(several, "shingle")
        return members, members.where(F.col("group") != F.col("largest.group"))

    def left_over(members: DataFrame) -> DataFrame:
        """Pairs of documents in different groups that may have enough n-grams in common.

        All n-grams of the documents left are counted, so that the rarest come first. Of a pair, the smaller set needs a
        prefix only half as long, and the larger one's depends on the smaller one's size; so buckets are kept by size.
        """
        def grams_of(ranks: DataFrame) -> DataFrame:
            return packed_texts.join(ranks.select("rank").distinct(), "rank", "left_semi").mapInArrow(_all_shingles(size), "shingle long, rank long")

        # those too different from even the smallest member of their bucket go first
        sizes = candidates.select("rank", "n").join(_own(grams_of(members)), "rank", "left")
        inside = members.select("shingle", "rank", "group").join(sizes, "rank")
        smallest = inside.groupBy("shingle").agg(F.min("n").alias("smallest"))
        able = inside.join(smallest, "shingle").where(
            (100 + percent) * (F.col("n") - F.coalesce("own", F.lit(0))) >= percent * (F.col("n") + F.col("smallest"))
        ).select("shingle", "rank", "group").checkpoint()
        mixed = able.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
        groups = able.join(mixed, "shingle", "left_semi").select("rank", "group").distinct().checkpoint()
        grams = shared(grams_of(groups))
        ordered = grams.groupBy("rank").agg(F.sort_array(F.collect_list(F.struct("frequency", "shingle"))).alias("grams"))
        sized = ordered.join(candidates.select("rank", "n"), "rank").join(groups, "rank")

        def start(other: Column) -> Column:
            """The n-grams among which the first shared one must be if the other set is at least this large."""
            before = F.col("n") - F.ceil(percent * (F.col("n") + other) / (100 + percent))
            return F.slice("grams", F.lit(1), F.greatest(before + 1 - (F.col("n") - F.size("grams")), F.lit(0)).cast("int"))

        least = F.greatest(F.ceil(F.col("n") * percent / 100), F.lit(1))
        bands = F.array_distinct(F.transform(F.sequence(_band(least), F.col("n"), _band_width(least)), _band))
        smaller = sized.select("rank", "n", "group", F.lit(True).alias("smaller"), _band(F.col("n")).alias("band"), start(F.col("n")).alias("grams"))
        larger = sized.select("*", F.explode(bands).alias("band")).select(
            "rank", "n", "group", F.lit(False).alias("smaller"), "band", start(F.greatest("band", least)).alias("grams"),
        )
        starts = smaller.unionAll(larger).select("rank", "n", "group", "smaller", "band", F.explode("grams.shingle").alias("shingle")).checkpoint()
        bucket = ["shingle", "band"]
        several = starts.groupBy(*bucket, "group").agg(F.count("*").alias("size")).groupBy(*bucket).agg(
            F.count("*").alias("groups"), F.max_by("group", F.struct("size", "group")).alias("largest"),
        ).where("groups > 1")
        sides = starts.join(several, bucket).withColumn("outside", F.col("group") != F.col("largest")).drop("groups", "largest")
        one = sides.where("smaller").select(*bucket, *(F.col(c).alias(f"{c}_a") for c in ("rank", "n", "group", "outside")))
        other = sides.where("not smaller").select(*bucket, *(F.col(c).alias(f"{c}_b") for c in ("rank", "n", "group", "outside")))
        # the members of a bucket's largest group are never compared with each other
        met = one.where("outside_a").join(other, bucket).unionAll(one.where("not outside_a").join(other.where("outside_b"), bucket))
        return met.where(
            (F.col("group_a") != F.col("group_b")) & (F.struct("n_a", "rank_a") < F.struct("n_b", "rank_b"))
        ).select(F.col("rank_a").alias("a"), F.col("rank_b").alias("b"))

    links, groups = (spark.range(0).select(*(F.col("id").alias(c) for c in pair)) for pair in (("a", "b"), ("id", "component")))
    tried, more = 0, True
    while more:
        members, outside = placed(groups)
        last = tried == PIVOTS
        if last:
            pairs = left_over(members)
        else:
            pairs = outside.select(F.col("rank").alias("a"), F.col("largest.pivot").alias("b"))
        new = compared(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))).checkpoint()
        if new.isEmpty():
            tried, more = PIVOTS, not last  # pivots join no more groups: compare what is left
            continue
        links = links.unionAll(new)
        groups = components(links).checkpoint()
        tried, more = tried + 1, not last
    of_class = classes.join(groups, F.col("first") == F.col("id"), "left").select("h1", "h2", F.coalesce("component", "first").alias("component"))
    return sets.join(of_class, ["h1", "h2"], "left").select(
        "rank", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("rank")).alias("component"),
    )

