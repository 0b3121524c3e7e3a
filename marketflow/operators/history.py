"""What was known before: joining events with the latest earlier entry of slower histories."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_known(events: DataFrame, key: str, time: str, histories: dict[str, DataFrame],
               store: Callable[[DataFrame], DataFrame], bucket: str = "minute") -> DataFrame:
    """Adds to each event, for every history, the last entry stamped at or before the event.

    A history holds ``key`` and further columns, of which the first is the entry's time.
    The entry found becomes one struct column under the history's name, NULL without an
    earlier one.  Of entries with equal times, the one with the greatest further columns
    counts, compared in their order (NULL lowest).  Keys compare exactly.  Events without
    key or time stay, with NULL.

    Events and entries are ordered together, but only within one key and ``bucket`` of
    time, so no task gets all rows of a busy key.  What a bucket starts with comes from the
    ends of earlier buckets, one row each.  ``store`` (DataFrame -> DataFrame) keeps the
    merged rows, which are read twice.
    """
    def line(rows: DataFrame, at: str, slot: str) -> DataFrame:
        values = [c for c in rows.columns if slot == "event" or c != key]
        return rows.select(F.col(key).alias("key"), F.col(at).alias("at"), F.struct(*values).alias(slot))

    merged = line(events, time, "event")
    for name, entries in histories.items():
        at = next(c for c in entries.columns if c != key)
        known = entries.where(F.col(key).isNotNull() & F.col(at).isNotNull())
        merged = merged.unionByName(line(known, at, name), allowMissingColumns=True)
    merged = store(merged.withColumn("bucket", F.date_trunc(bucket, "at")))

    so_far = Window.partitionBy("key", "bucket").orderBy("at")  # takes in entries of the same moment
    inside = merged.select("key", "bucket", "event", *[F.max(name).over(so_far).alias(name) for name in histories])
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = merged.groupBy("key", "bucket").agg(*[F.max(name).alias(name) for name in histories])
    carried = ends.select("key", "bucket", *[F.max(name).over(earlier).alias(f"earlier_{name}") for name in histories])
    return (inside.where(F.col("event").isNotNull()).join(carried, ["key", "bucket"], "left")
            .select("event.*", *[F.coalesce(name, f"earlier_{name}").alias(name) for name in histories]))


def trade_facts(trades: DataFrame, products: DataFrame, quotes: DataFrame,
                store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each trade with its notional, and the product state and quote last known before it happened.

    ``trades`` holds each trade once, ``products`` typed snapshots and ``quotes`` one row per
    ticker poll (product_id, ingested_at, best_bid, best_ask).  Snapshots and quotes stamped
    later than a trade never change its row.
    """
    own = trades.select("product_id", "trade_id", "trade_timestamp", "side", "price", "size")
    histories = {
        "snapshot": products.select("product_id", F.col("ingested_at").alias("snapshot_at"), "price", "status",
                                    "quote_currency_id", "base_currency_id"),
        "quote": quotes.select("product_id", F.col("ingested_at").alias("quote_at"), "best_bid", "best_ask"),
    }
    return last_known(own, "product_id", "trade_timestamp", histories, store).select(
        *own.columns, (F.col("price") * F.col("size")).cast("decimal(38,12)").alias("notional"),
        "snapshot.snapshot_at", "snapshot.base_currency_id", "snapshot.quote_currency_id", "snapshot.status",
        "quote.quote_at", "quote.best_bid", "quote.best_ask")
