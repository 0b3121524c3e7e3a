"""Bars from one-minute candles: hourly and daily OHLC, re-poll de-duplication, gaps, returns.

First and last values come from ``min_by`` / ``max_by`` aggregates with an explicit
tie-break key, which aggregate map-side before the shuffle instead of ranking every
candle in a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OHLC_COLUMNS = ("time_hour", "product_id", "open_price", "high_price", "low_price", "close_price",
                "hourly_volume")


def _first_value(value: str) -> Column:
    """``value`` of the earliest start; ties to the latest ingested_at, then the greatest value."""
    return F.max_by(value, F.struct(-F.unix_micros("start"), F.col("ingested_at"), F.col(value)))


def _last_value(value: str, tie_value: str | None = None) -> Column:
    """``value`` of the latest start; ties to the latest ingested_at, then the greatest value."""
    return F.max_by(value, F.struct(F.col("start"), F.col("ingested_at"), F.col(tie_value or value)))


def ohlc(candles: DataFrame, unit: str = "hour", close_from: str = "close",
         bucket: str = "time_hour", volume: str = "hourly_volume") -> DataFrame:
    """Open, high, low, close and volume per product and ``unit`` bucket of ``start``.

    ``close_from="open"`` takes the last candle's open as the close, matching tables
    built under that convention.  High, low and volume skip NULLs; a NULL in the
    winning candle stays NULL.  Repeated candles all count.
    """
    return (candles
            .groupBy(F.date_trunc(unit, "start").alias(bucket), "product_id")
            .agg(_first_value("open").alias("open_price"),
                 F.max("high").alias("high_price"),
                 F.min("low").alias("low_price"),
                 _last_value(close_from).alias("close_price"),
                 F.sum("volume").alias(volume)))


def ohlc_hourly(candles: DataFrame, close_from: str = "close") -> DataFrame:
    return ohlc(candles, "hour", close_from).select(*OHLC_COLUMNS)


def hour_ends(candles: DataFrame) -> DataFrame:
    """What hourly bars are made of: each hour's first and last candle, extremes and volume."""
    first = F.struct((-F.unix_micros("start")).alias("earliness"), "ingested_at", F.col("open").alias("price"))
    last = F.struct("start", "ingested_at", F.col("close").alias("price"))
    return (candles.groupBy(F.date_trunc("hour", "start").alias("time_hour"), "product_id")
            .agg(F.max(first).alias("first"), F.max("high").alias("high_price"), F.min("low").alias("low_price"),
                 F.max(last).alias("last"), F.sum("volume").alias("hourly_volume")))


def merged_hour_ends(ends: DataFrame) -> DataFrame:
    """One row per hour and product from :func:`hour_ends` of several parts of the candles."""
    return (ends.groupBy("time_hour", "product_id")
            .agg(F.max("first").alias("first"), F.max("high_price").alias("high_price"), F.min("low_price").alias("low_price"),
                 F.max("last").alias("last"), F.sum("hourly_volume").alias("hourly_volume")))


def bars_of_hour_ends(ends: DataFrame) -> DataFrame:
    return (ends.withColumn("open_price", F.col("first.price")).withColumn("close_price", F.col("last.price"))
            .select(*OHLC_COLUMNS))


def dedupe_candles(candles: DataFrame) -> DataFrame:
    """One candle per (product_id, start): the newest poll's version.

    Ties on ingested_at go to the greatest volume, then the greatest close (NULL lowest).
    """
    columns = candles.columns
    preference = F.struct("ingested_at", "volume", "close")
    return (candles.groupBy("product_id", "start")
            .agg(F.max_by(F.struct(*columns), preference).alias("c"))
            .select(*[F.col(f"c.{c}").alias(c) for c in columns]))


def ohlc_hourly_dedup(candles: DataFrame) -> DataFrame:
    return ohlc_hourly(dedupe_candles(candles))


def ohlc_daily(candles: DataFrame) -> DataFrame:
    """Daily bars from de-duplicated candles, with the number of distinct minutes."""
    unique = dedupe_candles(candles).where(F.col("start").isNotNull())
    return (unique
            .groupBy("product_id", F.to_date("start").alias("day"))
            .agg(_first_value("open").alias("open_price"),
                 F.max("high").alias("high_price"),
                 F.min("low").alias("low_price"),
                 _last_value("close").alias("close_price"),
                 F.sum("volume").alias("volume"),
                 F.count(F.lit(1)).alias("candles")))


def candle_minute_gaps(candles: DataFrame) -> DataFrame:
    """Distinct candle starts and missing minutes per product hour that has any candle."""
    present = F.count_distinct("start").cast("int")
    return (candles.where(F.col("start").isNotNull())
            .groupBy("product_id", F.date_trunc("hour", "start").alias("time_hour"))
            .agg(present.alias("candles_present"))
            .withColumn("minutes_missing", (F.lit(60) - F.col("candles_present")).cast("int")))


def hourly_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close log return between each bar and the product's previous bar.

    Bars are one row per product and hour, so the per-product window is small.
    """
    ordered = Window.partitionBy("product_id").orderBy("time_hour")
    prev_close = F.lag("close_price").over(ordered)
    prev_hour = F.lag("time_hour").over(ordered)
    valid = (F.col("close_price") > 0) & (F.col("prev_close") > 0)
    return (bars.where(F.col("time_hour").isNotNull())
            .select("product_id", "time_hour", "close_price",
                    prev_hour.alias("prev_hour"), prev_close.alias("prev_close"))
            .where(F.col("prev_hour").isNotNull())
            .select("product_id", "time_hour", "prev_hour",
                    ((F.unix_seconds("time_hour") - F.unix_seconds("prev_hour")) / 3600)
                    .cast("int").alias("hours_apart"),
                    F.when(valid, F.ln(F.col("close_price") / F.col("prev_close"))).alias("log_return")))


def volume_lag_pairs(bars: DataFrame, volume: str = "hourly_volume") -> DataFrame:
    """Per product, each bar's log volume paired with the bar one hour before it.

    Only bars exactly one hour apart form a pair; a missing hour breaks the chain.
    """
    ordered = Window.partitionBy("product_id").orderBy("time_hour")
    y = F.log1p(F.col(volume))
    return (bars.where(F.col("time_hour").isNotNull() & (F.col(volume) >= 0))
            .select("product_id", "time_hour", y.alias("y"),
                    F.lag(y).over(ordered).alias("x"), F.lag("time_hour").over(ordered).alias("prev_hour"))
            .where(F.col("x").isNotNull()
                   & (F.unix_seconds("time_hour") - F.unix_seconds("prev_hour") == 3600)))


def fit_volume_autoregression(pairs: DataFrame) -> DataFrame:
    """Least-squares fit of ``y = intercept + slope * x`` per product from summed moments.

    Products with fewer than three pairs or no spread in x get slope 0 and the mean
    as intercept (a flat forecast).
    """
    n = F.count(F.lit(1))
    moments = pairs.groupBy("product_id").agg(
        n.alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    usable = (F.col("n") >= 3) & (F.abs(denom) > 1e-12)
    slope = F.when(usable, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    return (moments.withColumn("slope", slope)
            .withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
            .select("product_id", F.col("n").alias("training_pairs"), "slope", "intercept"))


def forecast_next_hour(bars: DataFrame, volume: str = "hourly_volume") -> DataFrame:
    """Each product's volume forecast for the hour after its latest bar.

    A product without two consecutive hours has nothing to learn from: its latest volume is the forecast.
    """
    model = fit_volume_autoregression(volume_lag_pairs(bars, volume))
    last = (bars.where(F.col("time_hour").isNotNull() & (F.col(volume) >= 0))
            .groupBy("product_id")
            .agg(F.max_by(F.struct("time_hour", volume), "time_hour").alias("b"))
            .select("product_id", F.col("b.time_hour").alias("last_hour"), F.col(f"b.{volume}").alias("last_volume")))
    predicted = F.expm1(F.col("intercept") + F.col("slope") * F.log1p(F.col("last_volume")))
    predicted = F.coalesce(predicted, F.col("last_volume"))
    return (last.join(model, "product_id", "left")
            .select("product_id", (F.col("last_hour") + F.expr("INTERVAL 1 HOUR")).alias("forecast_hour"),
                    "last_hour", "last_volume", F.greatest(predicted, F.lit(0.0)).alias("forecast_volume"),
                    F.coalesce("training_pairs", F.lit(0)).alias("training_pairs"), "slope", "intercept"))


def evaluate_forecast(bars: DataFrame, volume: str = "hourly_volume") -> DataFrame:
    """Held-out check of :func:`forecast_next_hour`: each product's latest bar is hidden.

    The model is fitted on the other bars and forecasts the hidden hour when it directly
    follows the previous bar.  Returns per product the actual volume, the forecast,
    the naive forecast (the previous hour's volume) and both absolute errors.
    """
    latest = F.max("time_hour").over(Window.partitionBy("product_id"))
    marked = bars.where(F.col("time_hour").isNotNull() & (F.col(volume) >= 0)).withColumn("held_out", F.col("time_hour") == latest)
    training = marked.where(~F.col("held_out")).drop("held_out")
    held = marked.where(F.col("held_out")).select("product_id", F.col("time_hour").alias("forecast_hour"),
                                                  F.col(volume).alias("actual_volume"))
    forecast = forecast_next_hour(training, volume)
    return (forecast.join(held, ["product_id", "forecast_hour"], "inner")
            .select("product_id", "forecast_hour", "actual_volume", "forecast_volume",
                    F.col("last_volume").alias("naive_volume"),
                    F.abs(F.col("forecast_volume") - F.col("actual_volume")).alias("model_error"),
                    F.abs(F.col("last_volume") - F.col("actual_volume")).alias("naive_error")))
