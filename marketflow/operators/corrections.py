"""Judging quarantined records again under corrected event types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions.json import ROUTES
from marketflow.operators.envelope import tag_events
from marketflow.operators.parse import parse_candles, parse_products, parse_trades
from marketflow.operators.quality import DROP, FAIL, RULES_BY_TABLE, Rule

RECORD_KEY = ["partition", "offset"]

#: Typed table and parser of each route.
TARGETS = {"ticker": ("trades", parse_trades), "candle": ("candles", parse_candles), "product": ("products", parse_products)}


def _all_ok(rules: tuple[Rule, ...], action: str):
    ok = F.lit(True)
    for rule in rules:
        if rule.action == action:
            ok = ok & rule.ok()
    return ok


def with_corrections(quarantine: DataFrame, corrections: dict[str, str]) -> DataFrame:
    """Adds ``corrected``, the route that a record of unknown type gets by its exact event type, else NULL."""
    if wrong := set(corrections.values()) - set(ROUTES):
        raise ValueError(f"not an event type: {', '.join(sorted(wrong))}")
    corrected = F.lit(None).cast("string")
    for received, meant in corrections.items():
        corrected = F.when((F.col("reason") == "unknown_type") & (F.col("event_type") == received), meant).otherwise(corrected)
    return quarantine.withColumn("corrected", corrected)


def corrected_rows(quarantine: DataFrame, route: str) -> DataFrame:
    """Typed rows of the records corrected to ``route``, with partition and offset.

    ``fails`` marks rows that break a fail rule, ``stays`` rows that no drop rule removes.
    """
    table, parse = TARGETS[route]
    records = quarantine.where(F.col("corrected") == route).select(*RECORD_KEY, "raw")
    tagged = tag_events(records).withColumn("event_type", F.lit(route)).withColumn("route", F.lit(route))
    rules = RULES_BY_TABLE[table]
    return (parse(tagged, keep=tuple(RECORD_KEY))
            .withColumn("fails", ~_all_ok(rules, FAIL)).withColumn("stays", _all_ok(rules, DROP)))


def judge_corrections(quarantine: DataFrame) -> DataFrame:
    """One row per quarantined record: whether its correction lets it into a typed table, and with how many rows.

    Columns: partition, offset, reason, event_type, outcome ('replayed' or 'kept'), target and
    rows_added.  A record with any row that breaks a fail rule is kept whole.
    """
    counts = None
    for route in TARGETS:
        own = (corrected_rows(quarantine, route).groupBy(*RECORD_KEY)
               .agg(F.bool_or("fails").alias("fails"), F.count_if("stays").alias("rows")))
        counts = own if counts is None else counts.unionByName(own)
    replayed = F.col("corrected").isNotNull() & ~F.coalesce("fails", F.lit(False))
    target = F.lit(None).cast("string")
    for route, (table, _) in TARGETS.items():
        target = F.when(F.col("corrected") == route, table).otherwise(target)
    return quarantine.join(counts, RECORD_KEY, "left").select(
        *RECORD_KEY, "reason", "event_type", F.when(replayed, "replayed").otherwise("kept").alias("outcome"),
        F.when(replayed, target).alias("target"), F.when(replayed, F.coalesce("rows", F.lit(0))).otherwise(0).alias("rows_added"))
