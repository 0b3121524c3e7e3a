"""Published versions and replays of quarantined records. All messages are made up for these tests."""

import json

import pytest
from pyspark.sql import functions as F

from marketflow.functions.time import use_utc
from marketflow.operators.envelope import quarantine_unrouted
from marketflow.plans import batch, stored
from marketflow.plans.stored import SilverStore
from marketflow.sources.tables import current_table, new_workspace, refreshed
from marketflow.streaming.medallion import SILVER_TABLES, silver_rows


def numbers(spark, n):
    return spark.range(n).toDF("n")


def ticker(*trades, **more):
    sold = [{"trade_id": i, "product_id": "A-USD", "price": price, "size": "1", "side": "BUY", "time": "2025-03-03T00:00:00Z"} for i, price in trades]
    return {"product_id": "A-USD", "ingested_at": "2025-03-03T00:00:01", "payload": {"trades": sold}, **more}


def messages():
    candle = {"start": "1740960000", "open": "1", "close": "2"}
    return [
        ticker(("1", "5"), ("2", ""), ("3", "6"), event_type="Ticker"),
        ticker(("4", "5"), (None, "5"), event_type="Ticker"),  # breaks a fail rule
        ticker(event_type="Ticker"),
        ticker(("5", "5"), event_type="heartbeat"),
        ticker(("6", "5")),
        {"event_type": "CANDLE", "product_id": "A-USD", "payload": candle},
        {"event_type": "Product", "payload": {"product_id": "A-USD", "price": "3"}},
        {"event_type": "Product", "payload": {"product_id": "A-USD", "price": "0"}},  # breaks a fail rule
        None,
    ]


@pytest.fixture
def store(spark):
    use_utc(spark)
    rows = [(7, i, json.dumps(m) if m else None) for i, m in enumerate(messages())] + [(7, 9, '{"event_type": "Ticker"')]
    records = spark.createDataFrame(rows, "partition int, offset long, raw string").withColumn("timestamp", F.lit("2025-03-03").cast("timestamp"))
    made = SilverStore(spark, new_workspace(spark, "store"))
    made.add({name: silver_rows(records, name, observe=False) for name in SILVER_TABLES}, quarantine_unrouted(records))
    made.records = records
    return made


def sizes(store):
    return {name: store.table(name).count() for name in ("trades", "candles", "products")}


def test_each_corrected_record_is_added_once(spark, store):
    before, old = sizes(store), store.table("trades").collect()
    corrections = {"Ticker": "ticker", "CANDLE": "candle", "Product": "product"}
    got = {r.offset: (r.outcome, r.target, r.rows_added) for r in store.replay(corrections).collect()}
    assert got == {0: ("replayed", "trades", 2), 2: ("replayed", "trades", 0), 5: ("replayed", "candles", 1), 6: ("replayed", "products", 1),
                   **{i: ("kept", None, 0) for i in (1, 3, 4, 7, 8, 9)}}
    after = sizes(store)
    assert {name: after[name] - n for name, n in before.items()} == {"trades": 2, "candles": 1, "products": 1}
    new = [r for r in store.table("trades").collect() if r not in old]
    assert {(r.event_type, r.trade_id) for r in new} == {("ticker", "1"), ("ticker", "3")}
    assert {r.offset for r in store.quarantine().collect()} == {1, 3, 4, 7, 8, 9}

    assert store.replay(corrections).where("outcome = 'replayed'").count() == 0 and sizes(store) == after
    # collecting the same records again brings none of the replayed ones back
    nothing = {name: store.table(name).limit(0) for name in after}
    SilverStore(spark.newSession(), store.root).add(nothing, quarantine_unrouted(store.records))
    assert store.replay(corrections).where("outcome = 'replayed'").count() == 0 and sizes(store) == after


def test_unknown_targets_are_refused(store):
    with pytest.raises(ValueError, match="trade"):
        store.replay({"Ticker": "trade"})


def test_replay_of_a_topic_reports_every_quarantined_record(spark, sf_tiny):
    report = stored.replay_quarantine(spark, sf_tiny)
    assert report.count() == batch.quarantine_unrouted(spark, sf_tiny).count()
    assert {r.event_type for r in report.where("outcome = 'replayed'").collect()} <= {"Ticker"}


def test_another_session_reads_the_newest_refresh(spark):
    for n in (3, 5):
        refreshed(numbers(spark, n), "made_up_table")
        assert current_table(spark.newSession(), "made_up_table").count() == n
