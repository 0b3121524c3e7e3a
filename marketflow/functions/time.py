"""Time handling.  Every clock in the feeds is UTC; zone-less text is read as UTC."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session settings that results depend on, above all the time zone: UTC.

    Dates, hour truncation and zone-less timestamp text all depend on the session
    zone, and Spark binds it when a plan is analysed, so call this before building one.
    JSON objects may repeat a key; the last one counts.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def utc_timestamp(text: Column) -> Column:
    """ISO text to a timestamp; zone-less text is read in the session zone (UTC).

    Unreadable text gives NULL instead of failing the job.
    """
    return text.try_cast("timestamp")


def epoch_seconds_to_timestamp(text: Column) -> Column:
    """Epoch-seconds text (fractions allowed) to a timestamp; unreadable text gives NULL."""
    return F.timestamp_seconds(text.try_cast("decimal(18,6)"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)
