"""Aggregates over typed trades: daily summaries, VWAP, 15-minute metrics, bars, gaps.

Summaries share one set of aggregate expressions.  Sums of price × size stay exact
decimals; shares and VWAP divide the exact sums as doubles and give NULL for a zero
denominator.  Every aggregate runs map-side (partial) before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VOLUME_TYPE = "decimal(28,10)"
VALUE_TYPE = "decimal(38,12)"

SUMMARY_COLUMNS = (
    "buy_trades_count", "sell_trades_count", "total_volume", "buy_volume", "sell_volume",
    "buy_trade_value", "sell_trade_value", "buy_percentage", "sell_percentage",
)


def _ratio(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def side_measures() -> list[Column]:
    """Counts, volumes and notional values per side; total volume over all sides."""
    buy = F.col("side") == "BUY"
    sell = F.col("side") == "SELL"
    value = F.col("price") * F.col("size")
    return [
        F.count_if(buy).alias("buy_trades_count"),
        F.count_if(sell).alias("sell_trades_count"),
        F.sum("size").alias("total_volume"),
        F.sum(F.when(buy, F.col("size"))).alias("buy_volume"),
        F.sum(F.when(sell, F.col("size"))).alias("sell_volume"),
        F.sum(F.when(buy, value)).alias("buy_trade_value"),
        F.sum(F.when(sell, value)).alias("sell_trade_value"),
    ]


def with_shares(summary: DataFrame) -> DataFrame:
    """Adds each side's share of total volume, as a fraction from 0 to 1."""
    return (summary
            .withColumn("buy_percentage", _ratio(F.col("buy_volume"), F.col("total_volume")))
            .withColumn("sell_percentage", _ratio(F.col("sell_volume"), F.col("total_volume"))))


def trade_sums(trades: DataFrame) -> DataFrame:
    """Counts, volumes and values of the daily summary; sums of parts of the trades can be added up."""
    return (trades
            .groupBy("product_id", F.to_date("trade_timestamp").alias("trade_day"))
            .agg(*side_measures()))


def added_trade_sums(sums: DataFrame) -> DataFrame:
    """One row per product and day from the sums of several parts of the trades, with the same types."""
    measures = [c for c in sums.columns if c not in ("product_id", "trade_day")]
    return (sums.groupBy("product_id", "trade_day")
            .agg(*[F.sum(c).cast(sums.schema[c].dataType).alias(c) for c in measures]))


def summary_of_sums(sums: DataFrame) -> DataFrame:
    return with_shares(sums).select("product_id", "trade_day", *SUMMARY_COLUMNS)


def trade_summary(trades: DataFrame) -> DataFrame:
    """Per product and UTC trade day: buy and sell counts, volumes, values and shares.

    Rows with a NULL trade_timestamp form their own group with a NULL trade_day.
    """
    return summary_of_sums(trade_sums(trades))


def vwap(trades: DataFrame, unit: str = "day") -> DataFrame:
    """Volume-weighted average price per product and ``unit`` bucket (day, hour, ...)."""
    return (trades.where(F.col("trade_timestamp").isNotNull())
            .groupBy("product_id", F.date_trunc(unit, "trade_timestamp").alias("bucket_start"))
            .agg(F.sum("size").alias("volume"), F.sum(F.col("price") * F.col("size")).alias("value"))
            .select("product_id", "bucket_start", "volume",
                    _ratio(F.col("value"), F.col("volume")).alias("vwap")))


def trading_metrics(trades: DataFrame, width: str = "15 minutes") -> DataFrame:
    """The daily summary's nine measures, trade count and VWAP per epoch-aligned bucket.

    Buckets are half-open ``[window_start, window_end)``.
    """
    summary = (trades.where(F.col("trade_timestamp").isNotNull())
               .groupBy("product_id", F.window("trade_timestamp", width).alias("w"))
               .agg(F.count(F.lit(1)).alias("trade_count"), *side_measures(),
                    F.sum(F.col("price") * F.col("size")).alias("value")))
    return (with_shares(summary)
            .withColumn("vwap", _ratio(F.col("value"), F.col("total_volume")))
            .select("product_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "trade_count", *SUMMARY_COLUMNS, "vwap"))


def dedupe_trades(trades: DataFrame) -> DataFrame:
    """One row per (product_id, trade_id), for trades that several polls delivered.

    Keeps the row with the latest ingested_at; among rows still tied, the smallest
    price, then size, then the earliest trade_timestamp.
    """
    columns = trades.columns
    preference = F.struct(
        F.col("ingested_at"), -F.col("price"), -F.col("size"), -F.unix_micros("trade_timestamp"))
    return (trades.groupBy("product_id", "trade_id")
            .agg(F.max_by(F.struct(*columns), preference).alias("t"))
            .select(*[F.col(f"t.{c}").alias(c) for c in columns]))


def trade_summary_dedup(trades: DataFrame) -> DataFrame:
    return trade_summary(dedupe_trades(trades))


def ohlc_from_trades(trades: DataFrame, unit: str = "hour") -> DataFrame:
    """Bars from individual (de-duplicated) trades.

    Open is the earliest trade's price and close the latest's; ties on time go to the
    smaller trade id (as a number) for open and the larger for close.
    """
    timed = dedupe_trades(trades).where(F.col("trade_timestamp").isNotNull())
    order = F.struct("trade_timestamp", F.col("trade_id").try_cast("decimal(38,0)"))
    return (timed
            .groupBy("product_id", F.date_trunc(unit, "trade_timestamp").alias("time_hour"))
            .agg(F.min_by("price", order).alias("open_price"),
                 F.max("price").alias("high_price"),
                 F.min("price").alias("low_price"),
                 F.max_by("price", order).alias("close_price"),
                 F.sum("size").alias("volume"),
                 F.count(F.lit(1)).alias("trades")))


def buy_sell_imbalance(trades: DataFrame, unit: str = "hour") -> DataFrame:
    """Buy, sell and other volume and the order-flow imbalance per product and bucket."""
    timed = dedupe_trades(trades).where(F.col("trade_timestamp").isNotNull())
    side = F.col("side")
    zero = F.lit(0).cast(VOLUME_TYPE)

    def side_sum(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("size"))), zero).cast(VOLUME_TYPE)

    bars = (timed
            .groupBy("product_id", F.date_trunc(unit, "trade_timestamp").alias("time_hour"))
            .agg(side_sum(side == "BUY").alias("buy_volume"),
                 side_sum(side == "SELL").alias("sell_volume"),
                 side_sum(~F.coalesce(side.isin("BUY", "SELL"), F.lit(False))).alias("other_volume")))
    b, s = F.col("buy_volume").cast("double"), F.col("sell_volume").cast("double")
    return bars.withColumn("imbalance", F.try_divide(b - s, b + s))


def top_products_daily(summary: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest notional per day (ties by product id)."""
    # one digit less than the result, so that adding keeps all twelve decimals
    buy, sell = (F.coalesce(side, F.lit(0)).cast("decimal(37,12)") for side in ("buy_trade_value", "sell_trade_value"))
    notional = buy + sell
    ranked = Window.partitionBy("trade_day").orderBy(F.col("notional").desc(), F.col("product_id").asc())
    return (summary.where(F.col("trade_day").isNotNull())
            .select("trade_day", "product_id", notional.cast(VALUE_TYPE).alias("notional"), "total_volume")
            .withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= k)
            .select("trade_day", "rank", "product_id", "notional", "total_volume"))


def trade_id_gaps(trades: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """Runs of missing numeric trade ids per product.

    Ids are cut into fixed-width ranges so that no single task has to sort a hot
    product's whole id list: gaps inside a range come from a window over that range
    (at most ``bucket_width`` ids), gaps between ranges from a window over one
    summary row per non-empty range.
    """
    numeric = F.when(F.col("trade_id").rlike(r"^[+-]?[0-9]+$"), F.col("trade_id").try_cast("bigint"))
    ids = (trades.select("product_id", numeric.alias("id"))
           .where(F.col("id").isNotNull()).distinct()
           .withColumn("bucket", F.expr(f"id div {int(bucket_width)}")))
    inside = (ids
              .withColumn("next_id", F.lead("id").over(Window.partitionBy("product_id", "bucket").orderBy("id")))
              .where(F.col("next_id") - F.col("id") > 1)
              .select("product_id", F.col("id").alias("after_id"), F.col("next_id").alias("before_id")))
    ranges = ids.groupBy("product_id", "bucket").agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
    between = (ranges
               .withColumn("next_lo", F.lead("lo").over(Window.partitionBy("product_id").orderBy("bucket")))
               .where(F.col("next_lo") - F.col("hi") > 1)
               .select("product_id", F.col("hi").alias("after_id"), F.col("next_lo").alias("before_id")))
    return (inside.unionByName(between)
            .withColumn("missing", F.col("before_id") - F.col("after_id") - 1))


def approx_distinct_trades(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct trade ids per product and day (HyperLogLog++), never above the rows."""
    return (trades.where(F.col("trade_timestamp").isNotNull())
            .groupBy("product_id", F.to_date("trade_timestamp").alias("trade_day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("trade_id", rsd).alias("estimate"))
            .select("product_id", "trade_day", "rows",
                    F.least(F.greatest(F.col("estimate"), F.lit(1)), F.col("rows"))
                    .cast("bigint").alias("distinct_trades_approx")))


def approx_price_quantiles(trades: DataFrame, unit: str = "hour", accuracy: int = 10_000) -> DataFrame:
    """Approximate price quartiles per product and bucket (rank error at most n / accuracy)."""
    price = F.col("price").cast("double")
    q = F.percentile_approx(price, [0.25, 0.5, 0.75], accuracy)
    return (trades.where(F.col("trade_timestamp").isNotNull())
            .groupBy("product_id", F.date_trunc(unit, "trade_timestamp").alias("time_hour"))
            .agg(F.count(F.lit(1)).alias("trades"), q.alias("q"))
            .select("product_id", "time_hour", "trades",
                    F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")))
