"""Tagging, routing and inspecting raw envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions.json import (
    ROUTES, event_type_of, field, is_json_object, parse_json, route_of,
)
from marketflow.functions.time import utc_timestamp


def tag_events(records: DataFrame, raw: str = "raw") -> DataFrame:
    """Adds ``doc`` (the parsed VARIANT), ``event_type`` and ``route``.

    ``event_type`` is the top-level text field of a complete JSON object, else NULL;
    ``route`` is that type when it is exactly ticker, candle or product, else 'unrouted'.
    """
    if "doc" in records.columns:
        return records
    # The parse sits inside a generator: the optimizer cannot inline a generator's
    # output into later filters and projections, so each text is parsed exactly once.
    parsed = records.select("*", F.explode(F.array(parse_json(F.col(raw)))).alias("doc"))
    return (parsed
            .withColumn("event_type", event_type_of(F.col("doc")))
            .withColumn("route", route_of(F.col("event_type"))))


def tag_event_type(records: DataFrame) -> DataFrame:
    """partition, offset, event_type and route of every record."""
    return tag_events(records).select("partition", "offset", "event_type", "route")


def quarantine_unrouted(records: DataFrame) -> DataFrame:
    """Records that no typed table takes, with the reason.

    Reasons: 'null_value', 'malformed_json' (not a complete JSON object) and
    'unknown_type' (valid JSON whose event_type is missing or not an exact route).
    """
    tagged = tag_events(records)
    reason = (F.when(F.col("raw").isNull(), F.lit("null_value"))
              .when(~is_json_object(F.col("raw"), F.col("doc")), F.lit("malformed_json"))
              .when(F.col("route") == "unrouted", F.lit("unknown_type")))
    return (tagged
            .withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("partition", "offset", "timestamp", "raw",
                    F.when(is_json_object(F.col("raw"), F.col("doc")), F.col("event_type"))
                    .alias("event_type"),
                    "reason"))


def sample_per_type(tagged: DataFrame) -> DataFrame:
    """One example record per event type: the lowest partition, then the lowest offset."""
    first = F.min(F.struct("partition", "offset", "raw"))
    return (tagged.where(F.col("event_type").isNotNull())
            .groupBy("event_type").agg(first.alias("s"))
            .select("event_type", "s.partition", "s.offset", "s.raw"))


def route_counts_hourly(tagged: DataFrame) -> DataFrame:
    """Messages and bytes per route and hour of broker arrival."""
    return (tagged
            .groupBy("route", F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("bytes")))


def messages_per_product_hour(tagged: DataFrame) -> DataFrame:
    """Messages of each type and trades per envelope product and broker hour."""
    routed = tagged.where(F.col("route").isin(*ROUTES))
    trades = F.coalesce(F.array_size(field(F.col("doc"), "$.payload.trades", "array<variant>")), F.lit(0))
    return (routed
            .groupBy(field(F.col("doc"), "$.product_id").alias("product_id"),
                     F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.count_if(F.col("route") == "ticker").alias("tickers"),
                 F.count_if(F.col("route") == "candle").alias("candles"),
                 F.count_if(F.col("route") == "product").alias("products"),
                 F.sum(F.when(F.col("route") == "ticker", trades).otherwise(0)).cast("bigint").alias("trades")))


# Bit per JSON type, in alphabetical order of the names reported.
_JSON_TYPES = ("array", "boolean", "null", "number", "object", "string")
_TYPE_BIT = {name: 1 << i for i, name in enumerate(_JSON_TYPES)}


def _json_type_bit(node):
    as_map = field(node, "$", "map<string,variant>")
    as_array = field(node, "$", "array<variant>")
    scalar = F.schema_of_variant(node)
    return (F.when(as_map.isNotNull(), F.lit(_TYPE_BIT["object"]))
            .when(as_array.isNotNull(), F.lit(_TYPE_BIT["array"]))
            .when(F.is_variant_null(node), F.lit(_TYPE_BIT["null"]))
            .when(scalar == "STRING", F.lit(_TYPE_BIT["string"]))
            .when(scalar == "BOOLEAN", F.lit(_TYPE_BIT["boolean"]))
            .otherwise(F.lit(_TYPE_BIT["number"])))


def discover_schemas(records: DataFrame, checkpoint=None) -> DataFrame:
    """Every field path of every event type with the JSON types seen there.

    Paths start at the root object; object fields join with '.', array elements add
    '[]'.  ``messages`` counts messages holding the path at least once.  The walk
    goes level by level: each round expands only the objects and arrays found in
    the previous round (map entries or array elements of the VARIANT), so leaves are
    never copied again.  ``checkpoint`` (DataFrame -> DataFrame) stores each level so
    that later rounds do not recompute earlier ones; the loop ends at the first level
    without containers.
    """
    tagged = tag_events(records)
    objects = tagged.where(is_json_object(F.col("raw"), F.col("doc")))
    group = F.coalesce(F.col("event_type"), F.lit("<none>"))
    store = checkpoint or (lambda frame: frame.cache())
    level = store(objects.select(group.alias("event_type"), "partition", "offset",
                                 F.lit(None).cast("string").alias("path"), F.col("doc").alias("node"),
                                 _json_type_bit(F.col("doc")).alias("bit")))
    found = []
    while True:
        containers = level.where(F.col("bit").isin(_TYPE_BIT["object"], _TYPE_BIT["array"]))
        if containers.isEmpty():
            break
        node = F.col("node")
        fields = F.transform(F.map_entries(field(node, "$", "map<string,variant>")), lambda e: F.struct(
            F.concat_ws(".", F.col("path"), e["key"]).alias("path"), e["value"].alias("node")))
        items = F.transform(field(node, "$", "array<variant>"), lambda v: F.struct(
            F.concat(F.coalesce(F.col("path"), F.lit("")), F.lit("[]")).alias("path"), v.alias("node")))
        children = (containers
                    .select("event_type", "partition", "offset",
                            F.explode(F.coalesce(fields, items)).alias("c"))
                    .select("event_type", "partition", "offset", "c.path", "c.node",
                            _json_type_bit(F.col("c.node")).alias("bit")))
        level = store(children)
        found.append(level.drop("node"))
    if not found:
        found.append(level.drop("node"))  # no objects at all
    paths = found[0]
    for more in found[1:]:
        paths = paths.unionByName(more)
    per_message = (paths.groupBy("event_type", "path", "partition", "offset")
                   .agg(F.bit_or("bit").alias("bits")))
    per_path = (per_message.groupBy("event_type", "path")
                .agg(F.bit_or("bits").alias("bits"), F.count(F.lit(1)).alias("messages")))
    seen = [F.when(F.col("bits").bitwiseAND(F.lit(_TYPE_BIT[name])) != 0, F.lit(name))
            for name in _JSON_TYPES]
    return per_path.select(
        "event_type", F.col("path").alias("field_path"), F.array_compact(F.array(*seen)).alias("json_types"),
        "messages")


def schema_variants(tagged: DataFrame) -> DataFrame:
    """Every set of payload field names that each routed event type arrives in, with its messages and period.

    ``fields`` is NULL for messages whose payload is missing or not an object.  ``lacks`` names
    the fields that other variants of the type have and this one does not.
    """
    doc = F.col("doc")
    layout = F.array_sort(F.map_keys(field(doc, "$.payload", "map<string,variant>")))
    records = (tagged.where(F.col("route").isin(*ROUTES))
               .select("partition", "offset", "event_type", layout.alias("fields"),
                       utc_timestamp(field(doc, "$.ingested_at")).alias("seen"))
               .dropDuplicates(["partition", "offset"]))
    variants = (records.groupBy("event_type", "fields")
                .agg(F.count(F.lit(1)).alias("messages"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen")))
    every = (variants.select("event_type", F.explode("fields").alias("name"))
             .groupBy("event_type").agg(F.array_sort(F.collect_set("name")).alias("known")))
    return (variants.join(every, "event_type", "left")
            .select("event_type", "fields", F.array_except("known", "fields").alias("lacks"),
                    "messages", "first_seen", "last_seen"))
