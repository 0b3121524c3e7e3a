"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, from a table of links between longs `a` and `b`.

    Returns `id` and `component` for every id that has a link to another one. Large-star and small-star steps take
    turns until nothing changes; their number grows with the logarithm of the longest chain. Every pair of steps is
    checkpointed, so that lost executors cost one pair at most and the plan stays short. The table never holds more
    rows than the given links plus one for each id.
    """
    def tidy(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def star(around: DataFrame, least: DataFrame) -> DataFrame:
        """Tie all neighbours of each centre to the smallest of them."""
        return tidy(around.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            least.select("a", F.col("least").alias("b"))
        ))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first())

    pairs, before = tidy(links).checkpoint(), None
    while (now := state(pairs)) != before:
        before = now
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        pairs = star(both.where("b > a"), least)
        pairs = star(pairs, pairs.groupBy("a").agg(F.min("b").alias("least"))).checkpoint()
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
