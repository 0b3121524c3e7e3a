"""Chart indicators and return correlations from bars.

A product has one bar per hour or day, however busy it is, so ordering the bars of one
product in a task stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bars that a running average sums up at a time; its weights stay within a double's precision.
BLOCK = 256


def _finite(value: str) -> Column:
    return F.col(value).isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))


def with_running_average(bars: DataFrame, key: str, number: str, value: str, periods: int, name: str) -> DataFrame:
    """Adds Wilder's running average of ``value``: ((periods - 1) × the previous one + value) ÷ periods.

    ``number`` counts the bars of a key from 1.  Bar 1 has no value; the average starts at bar
    ``periods`` + 1 as the plain mean so far, and is NULL before.

    Each average depends on the one before, which windows cannot express.  So the weighted
    sums of blocks of bars are taken first, and what a block starts with is put together from
    the ends of the blocks before it.
    """
    keep = (periods - 1) / periods
    ordered = Window.partitionBy(key).orderBy(number)
    since = F.col(number) - F.lit(periods + 1)  # bars since the average started
    place = F.pmod(since, F.lit(BLOCK))
    start = F.avg(value).over(ordered.rowsBetween(-(periods - 1), 0))
    share = F.when(since == 0, start).when(since > 0, F.col(value) / periods)
    in_block = Window.partitionBy(key, "_block").orderBy(number)
    summed = (bars.withColumn("_share", share).withColumn("_block", F.floor(since / BLOCK))
              .withColumn("_sum", F.sum(F.col("_share") * F.pow(F.lit(keep), -place)).over(in_block) * F.pow(F.lit(keep), place)))
    ends = F.collect_list(F.when((since >= 0) & (place == BLOCK - 1), F.col("_sum"))).over(
        ordered.rowsBetween(Window.unboundedPreceding, -1))
    carried = F.aggregate(ends, F.lit(0.0), lambda so_far, end: so_far * keep ** BLOCK + end)
    average = F.when(since >= 0, F.col("_sum") + carried * F.pow(F.lit(keep), place + 1))
    return summed.withColumn(name, average).drop("_share", "_block", "_sum")


def chart_indicators(bars: DataFrame, average: int = 20, strength: int = 14) -> DataFrame:
    """Moving average, Bollinger bands and relative strength index of each bar's close.

    Bars without product, hour or finite close are left out; missing hours are skipped.  The
    bands lie two population standard deviations around the mean of the last ``average``
    closes.  The index is Wilder's: the running average of rises as a percentage of rises
    plus falls, NULL while both are 0.
    """
    usable = bars.where(F.col("product_id").isNotNull() & F.col("time_hour").isNotNull() & _finite("close_price"))
    ordered = Window.partitionBy("product_id").orderBy("time_hour")
    recent = ordered.rowsBetween(-(average - 1), 0)
    change = F.col("close_price") - F.lag("close_price").over(ordered)
    rows = usable.select(
        "product_id", "time_hour", "close_price", F.row_number().over(ordered).alias("number"),
        F.greatest(change, F.when(change.isNotNull(), 0.0)).alias("rise"),
        F.greatest(-change, F.when(change.isNotNull(), 0.0)).alias("fall"),
        F.avg("close_price").over(recent).alias("mean"), F.stddev_pop("close_price").over(recent).alias("deviation"))
    for value in ("rise", "fall"):
        rows = with_running_average(rows, "product_id", "number", value, strength, f"average_{value}")
    full = F.col("number") >= average
    return rows.select(
        "product_id", "time_hour", "close_price", F.when(full, F.col("mean")).alias(f"sma_{average}"),
        F.when(full, F.col("mean") + 2 * F.col("deviation")).alias("upper_band"),
        F.when(full, F.col("mean") - 2 * F.col("deviation")).alias("lower_band"),
        F.try_divide(100 * F.col("average_rise"), F.col("average_rise") + F.col("average_fall")).alias(f"rsi_{strength}"))


def return_correlations(bars: DataFrame) -> DataFrame:
    """Correlation of the daily log returns of every pair of products that share two intervals or more.

    A return belongs to the interval from the product's previous day with a price to this
    one, and only returns over the same interval are compared.  The correlation is NULL if
    either product's returns there are all equal.  Pairs come up once for each interval they
    share and are summed before they leave their task.
    """
    usable = bars.where(F.col("product_id").isNotNull() & F.col("day").isNotNull() & _finite("close_price") & (F.col("close_price") > 0))
    ordered = Window.partitionBy("product_id").orderBy("day")
    returns = (usable.select("product_id", "day", F.lag("day").over(ordered).alias("since"),
                             F.log(F.col("close_price") / F.lag("close_price").over(ordered)).alias("gain"))
               .where(F.col("since").isNotNull()))
    first = returns.select("since", "day", F.col("product_id").alias("product_a"), F.col("gain").alias("a"))
    second = returns.select("since", "day", F.col("product_id").alias("product_b"), F.col("gain").alias("b"))
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return (first.join(second, ["since", "day"]).where("product_a < product_b")
            .groupBy("product_a", "product_b")
            .agg(F.count(F.lit(1)).alias("intervals"), F.when(varies, correlation).alias("correlation"))
            .where("intervals >= 2"))
