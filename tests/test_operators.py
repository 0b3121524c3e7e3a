"""Operator semantics on small rows built by the tests (all values are made up)."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketflow.operators import candles as C
from marketflow.operators import trades as T
from marketflow.operators.envelope import quarantine_unrouted, tag_events
from marketflow.operators.parse import parse_trades
from marketflow.operators.quality import TRADE_RULES, enforce, rule_report

TS = dt.datetime


def trades_frame(spark, price_type="double", size_type="double"):
    rows = [("QNT-EUR", TS(2025, 2, 11, 8, 15), "SELL", 25.0, 4.0),
            ("QNT-EUR", TS(2025, 2, 11, 19, 40), "BUY", 40.0, 1.5),
            ("QNT-EUR", TS(2025, 2, 11, 23, 59), "SELL", 30.0, 2.0),
            ("QNT-EUR", TS(2025, 2, 11, 23, 59), "UNKNOWN", 10.0, 0.5)]
    frame = spark.createDataFrame(rows, "product_id string, trade_timestamp timestamp, side string, price double, size double")
    return frame.select("product_id", "trade_timestamp", "side", F.col("price").cast(price_type).alias("price"),
                        F.col("size").cast(size_type).alias("size"))


@pytest.mark.parametrize("price_type,size_type", [("double", "double"), ("decimal(18,2)", "decimal(18,10)")])
def test_trade_summary_counts_other_sides_only_in_the_total(spark, price_type, size_type):
    row = T.trade_summary(trades_frame(spark, price_type, size_type)).collect()[0]
    assert (row.buy_trades_count, row.sell_trades_count) == (1, 2)
    assert float(row.total_volume) == 8.0
    assert (float(row.buy_volume), float(row.sell_volume)) == (1.5, 6.0)
    assert (float(row.buy_trade_value), float(row.sell_trade_value)) == (60.0, 160.0)
    assert (row.buy_percentage, row.sell_percentage) == (0.1875, 0.75)


def test_decimal_summary_types(spark):
    summary = T.trade_summary(trades_frame(spark, "decimal(18,2)", "decimal(18,10)"))
    types = dict(summary.dtypes)
    assert types["total_volume"] == "decimal(28,10)"
    assert types["buy_trade_value"] == "decimal(38,12)"
    assert types["buy_percentage"] == "double"


def test_day_with_only_buys_has_null_sell_side(spark):
    frame = trades_frame(spark).where("side = 'BUY'")
    row = T.trade_summary(frame).collect()[0]
    assert row.sell_trades_count == 0
    assert row.sell_volume is None and row.sell_trade_value is None and row.sell_percentage is None


def test_vwap_covers_all_sides(spark):
    row = T.vwap(trades_frame(spark), "day").collect()[0]
    assert row.vwap == pytest.approx(28.125)


def test_fifteen_minute_buckets_are_half_open(spark):
    rows = [("X", TS(2024, 1, 1, 10, 14, 59, 999999), "BUY", 1.0, 1.0),
            ("X", TS(2024, 1, 1, 10, 15), "BUY", 1.0, 1.0)]
    frame = spark.createDataFrame(rows, "product_id string, trade_timestamp timestamp, side string, price double, size double")
    starts = sorted(r.window_start for r in T.trading_metrics(frame).collect())
    assert starts == [TS(2024, 1, 1, 10, 0), TS(2024, 1, 1, 10, 15)]


def candles_frame(spark, extra=()):
    rows = [("P", TS(2024, 1, 1, 10, 0), TS(2024, 1, 1, 10, 0, 5), 10.0, 12.0, 9.0, 11.0, 1.0),
            ("P", TS(2024, 1, 1, 10, 59), TS(2024, 1, 1, 10, 59, 5), 13.0, 15.0, 12.0, 14.0, 2.0),
            ("P", TS(2024, 1, 1, 11, 0), TS(2024, 1, 1, 11, 0, 5), 14.0, 16.0, 14.0, 16.0, 4.0), *extra]
    return spark.createDataFrame(rows, "product_id string, start timestamp, ingested_at timestamp, open double, "
                                       "high double, low double, close double, volume double")


def test_hourly_bar_and_open_as_close(spark):
    bars = {r.time_hour: r for r in C.ohlc_hourly(candles_frame(spark)).collect()}
    ten = bars[TS(2024, 1, 1, 10)]
    assert (ten.open_price, ten.high_price, ten.low_price, ten.close_price, ten.hourly_volume) == (10, 15, 9, 14, 3)
    ref = {r.time_hour: r for r in C.ohlc_hourly(candles_frame(spark), close_from="open").collect()}
    assert ref[TS(2024, 1, 1, 10)].close_price == 13


def test_repolled_candle_wins_and_dedupe_counts_once(spark):
    repoll = (("P", TS(2024, 1, 1, 10, 59), TS(2024, 1, 1, 11, 1), 13.0, 15.0, 12.0, 15.0, 3.0),)
    frame = candles_frame(spark, repoll)
    ten = [r for r in C.ohlc_hourly(frame).collect() if r.time_hour == TS(2024, 1, 1, 10)][0]
    assert (ten.close_price, ten.hourly_volume) == (15, 6)
    ten = [r for r in C.ohlc_hourly_dedup(frame).collect() if r.time_hour == TS(2024, 1, 1, 10)][0]
    assert (ten.close_price, ten.hourly_volume) == (15, 4)


def test_null_open_stays_null(spark):
    frame = candles_frame(spark).withColumn(
        "open", F.when(F.col("start") == F.lit(TS(2024, 1, 1, 10, 0)), None).otherwise(F.col("open")))
    ten = [r for r in C.ohlc_hourly(frame).collect() if r.time_hour == TS(2024, 1, 1, 10)][0]
    assert ten.open_price is None


def envelope(trades, product_id="ETH-USD", event_type="ticker"):
    return json.dumps({"event_type": event_type, "product_id": product_id, "ingested_at": "2024-01-01T10:00:05",
                       "payload": {"best_bid": "1999.50", "best_ask": "2000.50", "trades": trades}})


def trade(trade_id="7", price="2000.00", size="0.25", side="BUY", product_id="ETH-USD"):
    return {"trade_id": trade_id, "product_id": product_id, "price": price, "size": size,
            "time": "2024-01-01T10:00:01.500000Z", "side": side, "bid": "", "ask": "", "exchange": "X"}


def parsed(spark, texts):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "offset long, raw string")
    return parse_trades(tag_events(frame))


def test_trade_parsing_edges(spark):
    # made-up envelopes: a large size, a price to round, an empty list, a deliberately
    # truncated text and a wrongly cased type
    rows = parsed(spark, [envelope([trade(size="150"), trade(trade_id="8", price="1.005")]),
                          envelope([]), envelope([trade()])[:40], envelope([trade()], event_type="Ticker")]).collect()
    assert len(rows) == 2
    by_id = {r.trade_id: r for r in rows}
    assert by_id["7"].size == Decimal("150")
    assert by_id["8"].price == Decimal("1.01")
    assert by_id["7"].ingested_at == TS(2024, 1, 1, 10, 0, 5)


def test_drop_and_warn_rules(spark):
    texts = [envelope([trade(price=""), trade(trade_id="9", size="0"), trade(trade_id="10", size=None),
                       trade(trade_id="11", side="UNKNOWN"), trade(trade_id="12", product_id=None)])]
    rows = parsed(spark, texts)
    kept = enforce(rows, TRADE_RULES).collect()
    assert [r.trade_id for r in kept] == ["11"]
    report = {r.rule: r.violations for r in rule_report(rows, "trades", TRADE_RULES).collect()}
    assert report == {"unique_trade": 0, "product_not_null": 1, "price_not_null": 1, "size_value": 2,
                      "side_value": 1}


def test_fail_rule_aborts(spark):
    rows = parsed(spark, [envelope([trade(trade_id=None, size="0")])])
    with pytest.raises(Exception, match="unique_trade"):
        enforce(rows, TRADE_RULES).collect()


def test_quarantine_reasons(spark):
    frame = spark.createDataFrame(
        [(0, 0, TS(2024, 1, 1), None), (0, 1, TS(2024, 1, 1), envelope([])[:30]),
         (0, 2, TS(2024, 1, 1), envelope([], event_type="Ticker")), (0, 3, TS(2024, 1, 1), envelope([]))],
        "partition int, offset long, timestamp timestamp, raw string")
    reasons = {r.offset: r.reason for r in quarantine_unrouted(frame).collect()}
    assert reasons == {0: "null_value", 1: "malformed_json", 2: "unknown_type"}


def test_trade_id_gaps_across_ranges(spark):
    ids = ["1", "2", "5", "9", "10", "40"]
    frame = spark.createDataFrame([("P", i) for i in ids], "product_id string, trade_id string")
    gaps = sorted((r.after_id, r.before_id, r.missing) for r in T.trade_id_gaps(frame, bucket_width=8).collect())
    assert gaps == [(2, 5, 2), (5, 9, 3), (10, 40, 29)]


def test_volume_autoregression_matches_least_squares(spark):
    import math

    import numpy as np

    volumes = {"A": [5.0, 7.0, 6.0, 9.0, 8.0, 11.0, 10.0], "B": [1.0, 1.0, 2.0]}
    rows = [(p, TS(2024, 1, 1, h), v) for p, vs in volumes.items() for h, v in enumerate(vs)]
    rows.append(("A", TS(2024, 1, 1, 12), 4.0))  # after a gap: no pair with hour 6
    bars = spark.createDataFrame(rows, "product_id string, time_hour timestamp, hourly_volume double")
    model = {r.product_id: r for r in C.fit_volume_autoregression(C.volume_lag_pairs(bars)).collect()}
    y = np.log1p(volumes["A"])
    slope, intercept = np.polyfit(y[:-1], y[1:], 1)
    assert model["A"].training_pairs == 6
    assert model["A"].slope == pytest.approx(slope) and model["A"].intercept == pytest.approx(intercept)
    forecast = {r.product_id: r for r in C.forecast_next_hour(bars).collect()}
    assert forecast["A"].forecast_hour == TS(2024, 1, 1, 13)
    assert forecast["A"].forecast_volume == pytest.approx(math.expm1(intercept + slope * math.log1p(4.0)))
    assert model["B"].slope == 0.0


def _walk(node, path, out):
    kind = ("object" if isinstance(node, dict) else "array" if isinstance(node, list) else "null" if node is None
            else "boolean" if isinstance(node, bool) else "string" if isinstance(node, str) else "number")
    if path is not None:
        out.setdefault(path, set()).add(kind)
    if isinstance(node, dict):
        for key, value in node.items():
            _walk(value, key if path is None else f"{path}.{key}", out)
    elif isinstance(node, list):
        for value in node:
            _walk(value, (path or "") + "[]", out)


def test_discover_schemas_matches_brute_force(spark):
    from marketflow.operators.envelope import discover_schemas

    docs = [  # made-up envelopes with mixed types, nesting, empty lists and a bad text
        {"event_type": "ticker", "payload": {"trades": [{"price": "1", "size": 2}, {"price": None}], "best_bid": "1"}},
        {"event_type": "ticker", "payload": {"trades": [], "best_bid": 1.5}},
        {"event_type": "product", "payload": {"alias_to": ["a", "b"], "new": True, "deep": {"x": [[1, {"y": 2}]]}}},
        {"event_type": 7, "payload": {}},
        {"payload": None},
    ]
    texts = [json.dumps(d) for d in docs] + ['{"event_type": "ticker", "payload": {']
    frame = spark.createDataFrame([(0, i, t) for i, t in enumerate(texts)], "partition int, offset long, raw string")
    expected = {}
    for doc in docs:
        group = doc.get("event_type") if isinstance(doc.get("event_type"), str) else "<none>"
        paths = {}
        _walk(doc, None, paths)
        for path, kinds in paths.items():
            types, count = expected.get((group, path), (set(), 0))
            expected[(group, path)] = (types | kinds, count + 1)
    actual = {(r.event_type, r.field_path): (set(r.json_types), r.messages)
              for r in discover_schemas(frame).collect()}
    assert actual == expected


def test_forecast_evaluation_hides_each_products_last_hour(spark):
    import math

    volumes = {"A": [5.0, 7.0, 6.0, 9.0, 8.0, 11.0], "B": [1.0, 2.0, 4.0, 8.0]}
    rows = [(p, TS(2024, 1, 1, h), v) for p, vs in volumes.items() for h, v in enumerate(vs)]
    bars = spark.createDataFrame(rows, "product_id string, time_hour timestamp, hourly_volume double")
    result = {r.product_id: r for r in C.evaluate_forecast(bars).collect()}
    for product, series in volumes.items():
        training = spark.createDataFrame([(product, TS(2024, 1, 1, h), v) for h, v in enumerate(series[:-1])],
                                         "product_id string, time_hour timestamp, hourly_volume double")
        expected = C.forecast_next_hour(training).first().forecast_volume
        row = result[product]
        assert row.forecast_hour == TS(2024, 1, 1, len(series) - 1)
        assert row.forecast_volume == pytest.approx(expected)
        assert row.actual_volume == series[-1] and row.naive_volume == series[-2]
        assert math.isclose(row.model_error, abs(expected - series[-1]))


def _strict_json(text):
    def reject(token):
        raise ValueError(token)
    return json.loads(text, parse_constant=reject)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_discover_schemas_on_real_records_matches_brute_force(spark, data_root, scale):
    import os

    import duckdb

    from marketflow.plans import batch

    data_dir = f"{data_root}/{scale}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    records = duckdb.sql(f"""SELECT DISTINCT "partition", "offset", value
                             FROM read_parquet('{data_dir}/broker_records.parquet')""").fetchall()
    expected = {}
    for _, _, value in records:
        if value is None:
            continue
        try:
            doc = _strict_json(bytes(value).decode("utf-8"))
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        group = doc.get("event_type") if isinstance(doc.get("event_type"), str) else "<none>"
        paths = {}
        _walk(doc, None, paths)
        for path, kinds in paths.items():
            types, count = expected.get((group, path), (set(), 0))
            expected[(group, path)] = (types | kinds, count + 1)
    actual = {(r.event_type, r.field_path): (set(r.json_types), r.messages)
              for r in batch.discover_schemas(spark, data_dir).collect()}
    assert actual == expected
