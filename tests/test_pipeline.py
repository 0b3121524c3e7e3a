"""Streaming pipeline behaviour on small made-up topics."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marketflow.sources.broker import BROKER_SCHEMA, kafka_options
from marketflow.sources.tables import new_workspace
from marketflow.streaming.medallion import Layout, export_topic, land_and_split, read_silver, start_raw_stream, start_silver_stream
from marketflow.streaming.runner import finish, rule_counts


def test_kafka_options_bound_batches_and_fail_on_loss():
    # host, topic and secret are made up for the test
    options = kafka_options("broker:9093", "feed", secret="made-up-secret")
    assert options["maxOffsetsPerTrigger"] == "4500"
    assert options["startingOffsets"] == "earliest"
    assert options["failOnDataLoss"] == "true"
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert "org.apache.kafka.common.security.plain.PlainLoginModule" in options["kafka.sasl.jaas.config"]


def test_session_settings_choose_the_topic(spark, monkeypatch):
    from marketflow.sources import broker

    session, files = spark.newSession(), spark.range(1)
    assert broker.topic_stream(session, files) is files
    monkeypatch.setattr(broker, "kafka_stream", lambda _, options: options)
    session.conf.set("marketflow.topic.servers", "broker:9093")
    with pytest.raises(ValueError, match="topic.name"):
        broker.topic_stream(session, files)
    session.conf.set("marketflow.topic.name", "feed")
    session.conf.set("marketflow.topic.secret", "made-up-secret")  # host, topic and secret are made up for the test
    options = broker.topic_stream(session, files)
    assert options["subscribe"] == "feed" and "made-up-secret" in options["kafka.sasl.jaas.config"]


def test_a_record_lands_once_from_a_stand_in_source(spark):
    from marketflow.sources.replay import replay_stream

    layout = Layout(new_workspace(spark, "test-live"))
    for portion, offsets in enumerate(([0, 1, 2], [2, 3])):  # offset 2 comes again
        rows = [(None, b"{}", "feed", 0, i, dt.datetime(2024, 1, 1, 10, i), 0) for i in offsets]
        export_topic(spark.createDataFrame(rows, BROKER_SCHEMA), f"{layout.topic}/slice={portion}")
        source = replay_stream(spark, layout.topic, BROKER_SCHEMA + ", slice int").drop("slice")
        finish(start_raw_stream(spark, layout, source, dedupe=True))
    assert sorted(r.offset for r in spark.read.parquet(layout.raw).collect()) == [0, 1, 2, 3]


def _topic(spark, envelopes):
    stamp = dt.datetime(2024, 1, 1, 10)
    rows = [(None, json.dumps(e).encode(), "feed", 0, i, stamp + dt.timedelta(seconds=i), 0)
            for i, e in enumerate(envelopes)]
    rows.append(rows[0])  # the same record twice, as an export may hold it
    layout = Layout(new_workspace(spark, "test-topic"))
    export_topic(spark.createDataFrame(rows, BROKER_SCHEMA), layout.topic, records_per_file=2)
    return layout


def _ticker(trades):
    return {"event_type": "ticker", "product_id": "ETH-USD", "ingested_at": "2024-01-01T10:00:05",
            "payload": {"best_bid": "1", "best_ask": "2", "trades": trades}}


def _trade(trade_id, size):
    return {"trade_id": trade_id, "product_id": "ETH-USD", "price": "2000.00", "size": size,
            "time": "2024-01-01T10:00:01Z", "side": "BUY", "bid": "", "ask": "", "exchange": "X"}


def _product(price):
    # a made-up product snapshot with only a few of its fields
    return {"event_type": "product", "product_id": "ETH-USD", "ingested_at": "2024-01-01T10:00:05",
            "payload": {"product_id": "ETH-USD", "price": price, "base_currency_id": "ETH", "quote_currency_id": "USD"}}


def test_silver_stream_reports_rule_counts_per_batch(spark):
    layout = _topic(spark, [_ticker([_trade("1", "0.5"), _trade("2", "0")]), _ticker([_trade("3", "1")]),
                            _ticker([_trade("4", "0")])])
    raw = finish(start_raw_stream(spark, layout))
    assert raw.batches >= 2  # two records per file, one file per micro-batch
    assert spark.read.parquet(layout.raw).count() == 3
    run = finish(start_silver_stream(spark, layout, "trades"))
    counts = rule_counts(spark, run, "trades").groupBy("rule").agg(F.sum("violations").alias("v"))
    assert {r.rule: r.v for r in counts.collect()}["size_value"] == 2
    assert sorted(r.trade_id for r in read_silver(spark, layout, "trades").collect()) == ["1", "3"]


def test_fail_rule_commits_nothing_and_spares_other_streams(spark):
    layout = _topic(spark, [_ticker([_trade("1", "0.5")]), _product("0")])
    with pytest.raises(Exception, match="price_greater_than_zero"):
        land_and_split(spark, layout)
    assert read_silver(spark, layout, "trades").count() == 1
    committed = spark.read.parquet(layout.silver("products")) if _exists(spark, layout.silver("products")) else None
    assert committed is None or committed.count() == 0


def _exists(spark, path):
    try:
        spark.read.parquet(path).schema
        return True
    except Exception:
        return False


def test_captured_files_keep_path_and_landing_time(spark, tmp_path):
    import os

    from marketflow.sources.capture import captured_file_stream
    from marketflow.streaming.runner import write_stream

    folder = tmp_path / "capture"
    folder.mkdir()
    for i, stamp in enumerate((1_700_000_000, 1_700_000_600)):
        path = folder / f"part-{i}.json"
        path.write_text(json.dumps({"sequence_number": i, "body": json.dumps(_ticker([]))}) + "\n")
        os.utime(path, (stamp, stamp))
    stream = captured_file_stream(spark, str(folder), "sequence_number bigint, body string", fmt="json",
                                  files_per_batch=1)
    out, checkpoint = str(tmp_path / "landed"), str(tmp_path / "checkpoint")
    run = finish(write_stream(stream, out, checkpoint, "captured"))
    rows = sorted(spark.read.parquet(out).collect(), key=lambda r: r.sequence_number)
    assert run.batches == 2
    assert [r.file_path.endswith(f"part-{i}.json") for i, r in enumerate(rows)] == [True, True]
    assert rows[1].file_modified == dt.datetime.fromtimestamp(1_700_000_600)
    assert json.loads(rows[0].raw)["event_type"] == "ticker"


def _trade_on(trade_id, day):
    trade = _trade(trade_id, "1")
    trade["time"] = f"{day}T10:00:01Z"
    return trade


def _files(path):
    import os
    found = {}
    for folder, _, names in os.walk(path):
        for name in names:
            if name.endswith(".parquet"):
                full = os.path.join(folder, name)
                found[full] = (os.path.getmtime(full), open(full, "rb").read())
    return found


def test_second_run_without_input_changes_no_table(spark):
    from marketflow.streaming.medallion import run_medallion_layers

    layout = _topic(spark, [_ticker([_trade("1", "0.5")]), _product("5"),
                            {"event_type": "candle", "product_id": "ETH-USD", "ingested_at": "2024-01-01T10:00:05",
                             "payload": {"start": "1704103200", "open": "1", "high": "2", "low": "1", "close": "2",
                                         "volume": "3"}}])
    paths = run_medallion_layers(spark, layout)
    assert set(paths) == {"raw", "trades", "candles", "products", "trade_summary", "ohlc_hourly",
                          "market_summary", "dim_time"}
    before = _files(layout.root)
    run_medallion_layers(spark, layout)
    after = _files(layout.root)
    assert {p: v for p, v in after.items() if "_checkpoints" not in p} == \
        {p: v for p, v in before.items() if "_checkpoints" not in p}
    assert spark.read.parquet(paths["market_summary"]).count() == 1


def test_progress_of_long_runs_is_complete(spark):
    envelopes = [_ticker([_trade(str(i), "0" if i % 10 == 0 else "1")]) for i in range(104)]
    stamp = dt.datetime(2024, 1, 1, 10)
    rows = [(None, json.dumps(e).encode(), "feed", 0, i, stamp + dt.timedelta(seconds=i), 0)
            for i, e in enumerate(envelopes)]
    layout = Layout(new_workspace(spark, "test-long"))
    export_topic(spark.createDataFrame(rows, BROKER_SCHEMA), layout.topic, records_per_file=1)
    raw = finish(start_raw_stream(spark, layout), spark)
    assert raw.batches == 104 and sum(raw.input_rows) == 104
    run = finish(start_silver_stream(spark, layout, "trades", raw=_raw_one_file_per_batch(spark, layout)), spark)
    counts = rule_counts(spark, run, "trades").where("rule = 'size_value'").agg(F.sum("violations")).first()[0]
    assert run.batches == 104 and counts == 11


def test_metrics_of_long_runs_need_no_listener(spark):
    stamp = dt.datetime(2024, 1, 1, 10)
    rows = [(None, b"{}", "feed", 0, i, stamp + dt.timedelta(seconds=i), 0) for i in range(103)]
    layout = Layout(new_workspace(spark, "test-long-landing"))
    export_topic(spark.createDataFrame(rows, BROKER_SCHEMA), layout.topic, records_per_file=1)
    run = finish(start_raw_stream(spark, layout))
    assert run.batches == 103 and run.input_rows == [1] * 103


def _raw_one_file_per_batch(spark, layout):
    from marketflow.streaming.medallion import raw_stream
    return raw_stream(spark, layout, files_per_batch=1)


def test_lanes_land_side_by_side_and_each_record_once(spark):
    from marketflow.streaming.medallion import land_topic, raw_stream, read_raw, start_landing
    from marketflow.streaming.runner import finish_all, write_stream

    layout = Layout(new_workspace(spark, "test-lanes"), lanes=3)
    for portion, offsets in enumerate((range(40), range(30, 60))):  # ten records come again
        rows = [(None, b"{}", "feed", i % 2, i, dt.datetime(2024, 1, 1, 10, i), 0) for i in offsets]
        export_topic(spark.createDataFrame(rows, BROKER_SCHEMA), f"{layout.topic}/slice={portion}", records_per_file=5, lanes=3)
        queries = start_landing(spark, layout, dedupe=True)
        runs = [finish(query) for query in queries]
        assert len(runs) == 3 and max(run.batches for run in runs) < sum(run.batches for run in runs) / 2
        assert max(rows for run in runs for rows in run.input_rows) <= 5
    assert sorted(r.offset for r in read_raw(spark, layout).collect()) == list(range(60))
    assert land_topic(spark, layout, dedupe=True).batches == 0
    copy = f"{layout.root}/copy"
    finish_all([write_stream(raw_stream(spark, layout), copy, layout.checkpoint("copy"), "copy")])
    assert spark.read.parquet(copy).count() == 60


def test_a_lane_without_records_is_empty(spark):
    from marketflow.streaming.medallion import land_topic, read_raw

    layout = Layout(new_workspace(spark, "test-empty-lane"), lanes=4)
    row = (None, b"{}", "feed", 0, 7, dt.datetime(2024, 1, 1, 10), 0)
    for portion, rows in enumerate(([], [row])):
        export_topic(spark.createDataFrame(rows, BROKER_SCHEMA), f"{layout.topic}/slice={portion}", lanes=4)
        land_topic(spark, layout)
        assert read_raw(spark, layout).count() == len(rows)


def test_small_captured_files_share_replay_files_and_stay_whole(spark, tmp_path):
    from marketflow.plans.streams import CAPTURE_SCHEMA, export_capture_files

    landed = dt.datetime(2024, 1, 1, 10)
    rows = [(f"hub/0/{i}.avro", landed + dt.timedelta(seconds=i), n, str(n), landed, b"{}") for i in range(60) for n in range(3)]
    folder = export_capture_files(spark.createDataFrame(rows, CAPTURE_SCHEMA), str(tmp_path / "capture"))
    replayed = spark.read.parquet(folder).groupBy("file_path").agg(
        F.count("*").alias("rows"), F.count_distinct("_metadata.file_path").alias("files")).collect()
    assert len(replayed) == 60 and {(r["rows"], r.files) for r in replayed} == {(3, 1)}
    assert len(list((tmp_path / "capture").rglob("*.parquet"))) < 20
