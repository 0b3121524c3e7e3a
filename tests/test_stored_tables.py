"""Stored tables, and texts that only begin like a JSON object (all values are made up)."""

import datetime as dt

from marketflow.functions.time import use_utc
from marketflow.operators.envelope import discover_schemas, quarantine_unrouted, tag_events
from marketflow.plans import batch


def test_gold_and_quarantine_tables_show_the_newest_refresh(spark, sf_tiny):
    for build, name in ((batch.gold_trade_summary, "gold_trade_summary"), (batch.quarantine_unrouted, "quarantine")):
        build(spark, sf_tiny)
        newest = build(spark, sf_tiny)
        assert spark.table(name).inputFiles() == newest.inputFiles() and newest.count() > 0


def test_only_whole_json_objects_are_routed(spark):
    use_utc(spark)
    good = '{"event_type": "ticker", "a": [1]}'
    texts = [good, f" {good} \n", '{"event_type": "x", "event_type": "ticker"}', f"{good} xx", good + good, f"{good},{good}",
             f"{good}]", f"{good}] {{}}", f"{good}}}", good[:-1], "[1]", "", None, f'{good},"end of text"] junk']
    records = spark.createDataFrame([(0, i, t) for i, t in enumerate(texts)], "partition int, offset long, raw string")
    routes = {r.offset: r.route for r in tag_events(records).collect()}
    assert [routes[i] for i in range(len(texts))] == ["ticker"] * 3 + ["unrouted"] * 11
    rows = records.selectExpr("*", "timestamp'2025-01-01' as timestamp")
    reasons = {r.offset: r.reason for r in quarantine_unrouted(rows).collect()}
    assert reasons == {**{i: "malformed_json" for i in (*range(3, 12), 13)}, 12: "null_value"}


def test_schemas_of_deeply_nested_messages(spark):
    use_utc(spark)
    deep = '{"event_type": "x", "a": ' + "[" * 70 + "1" + "]" * 70 + "}"
    records = spark.createDataFrame([(0, 0, deep)], "partition int, offset long, raw string")
    found = discover_schemas(records, checkpoint=lambda rows: rows.checkpoint())
    assert max(r.field_path.count("[]") for r in found.collect()) == 70
    assert discover_schemas(records.limit(0)).count() == 0
