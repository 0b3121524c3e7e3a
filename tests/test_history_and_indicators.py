"""Last known values, chart indicators and correlations against plain loops. All values are made up for these tests."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from marketflow.operators import indicators
from marketflow.operators.envelope import schema_variants, tag_events
from marketflow.operators.history import last_known
from marketflow.operators.indicators import chart_indicators, return_correlations
from marketflow.plans import batch

START = dt.datetime(2025, 3, 3)


def same(a, b):
    return a is b is None or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_last_known_equals_a_search_of_all_entries(spark):
    rng = random.Random(1)
    moment = lambda: START + dt.timedelta(seconds=rng.randrange(0, 900, 5))
    events = [(rng.choice("AAAB"), i, moment()) for i in range(300)] + [("A", 900, None), (None, 901, START), ("C", 902, START)]
    states = [(rng.choice("AAB"), moment(), rng.choice([None, 1.0, 2.0])) for _ in range(60)] + [("A", None, 9.0), (None, START, 9.0)]
    rates = [("A", START + dt.timedelta(minutes=2), "only")]
    got = last_known(spark.createDataFrame(events, "product string, n int, at timestamp"), "product", "at", {
        "state": spark.createDataFrame(states, "product string, since timestamp, value double"),
        "rate": spark.createDataFrame(rates, "product string, since timestamp, value string"),
    }, store=lambda rows: rows.checkpoint()).collect()
    assert len(got) == len(events)
    for row in got:
        for name, entries in (("state", states), ("rate", rates)):
            before = [(t, v) for p, t, v in entries if p is not None and p == row.product and t and row.at and t <= row.at]
            best = max(before, key=lambda e: (e[0], e[1] is not None, e[1] or 0), default=None)
            assert (tuple(row[name]) if row[name] else None) == best


def test_later_snapshots_and_quotes_never_change_a_trade(spark, sf_tiny, monkeypatch):
    monkeypatch.setattr(batch, "refreshed", lambda rows, name: rows)
    whole = {(r.product_id, r.trade_id): r for r in batch.fact_trades(spark, sf_tiny).collect()}
    cut = START + dt.timedelta(days=14)
    products, polls = batch.silver_products, batch.ticker_messages
    monkeypatch.setattr(batch, "silver_products", lambda *a: products(*a).where(f"ingested_at < timestamp'{cut}'"))
    monkeypatch.setattr(batch, "ticker_messages", lambda *a, **k: polls(*a, **k).where(f"ingested_at < timestamp'{cut}'"))
    early = [r for r in batch.fact_trades(spark, sf_tiny).collect() if r.trade_timestamp and r.trade_timestamp < cut]
    assert early and all(r == whole[r.product_id, r.trade_id] for r in early)


def expected_indicators(closes):
    rise = fall = None
    for i, close in enumerate(closes):
        recent = closes[i - 19 : i + 1] if i >= 19 else None
        mean, wide = (np.mean(recent), 2 * np.std(recent)) if recent else (None, None)
        if i == 14:
            changes = np.diff(closes[:15])
            rise, fall = np.maximum(changes, 0).mean(), np.maximum(-changes, 0).mean()
        elif i > 14:
            change = close - closes[i - 1]
            rise, fall = (13 * rise + max(change, 0)) / 14, (13 * fall + max(-change, 0)) / 14
        yield mean, recent and mean + wide, recent and mean - wide, None if rise is None or rise + fall == 0 else 100 * rise / (rise + fall)


@pytest.mark.parametrize("block", [4, 256])
def test_indicators_equal_a_plain_loop(spark, monkeypatch, block):
    monkeypatch.setattr(indicators, "BLOCK", block)
    rng, rows = random.Random(2), []
    for product, n in (("A", 700), ("B", 19), ("C", 20), ("D", 15), ("E", 14), ("F", 40)):
        hours = sorted(rng.sample(range(2000), n))
        rows += [(product, START + dt.timedelta(hours=h), 5.0 if product == "F" else rng.uniform(90, 110)) for h in hours]
    odd = [("A", None, 1.0), (None, START, 1.0), ("A", START - dt.timedelta(hours=1), math.nan), ("A", START - dt.timedelta(hours=2), None)]
    got = defaultdict(list)
    bars = spark.createDataFrame(rows + odd, "product_id string, time_hour timestamp, close_price double")
    for r in chart_indicators(bars).orderBy("time_hour").collect():
        got[r.product_id].append(r)
    assert sum(map(len, got.values())) == len(rows)
    for own in got.values():
        for r, expected in zip(own, expected_indicators([r.close_price for r in own]), strict=True):
            assert all(map(same, (r.sma_20, r.upper_band, r.lower_band, r.rsi_14), expected)), (r, expected)


def test_correlations_equal_those_of_each_pair(spark):
    rng = random.Random(3)
    prices = {p: {d: rng.uniform(1, 2) for d in range(20) if rng.random() < 0.8} for p in "ABCdé"}
    prices |= {"flat": {d: 2.0**d for d in range(20)}, "once": {0: 1.0, 1: 2.0}, "twice": {0: 1.0, 1: 2.0, 2: 1.0}}
    rows = [(p, START.date() + dt.timedelta(days=d), x) for p, own in prices.items() for d, x in own.items()]
    rows += [("A", None, 1.0), (None, START.date(), 1.0), ("A", START.date() - dt.timedelta(days=3), 0.0)]
    returns = {}
    for p, own in prices.items():
        days = sorted(own)
        returns[p] = {(a, b): math.log(own[b] / own[a]) for a, b in zip(days, days[1:])}
    expected = {}
    for a in prices:
        for b in prices:
            if a < b and len(shared := sorted(returns[a].keys() & returns[b].keys())) >= 2:
                x, y = [returns[a][s] for s in shared], [returns[b][s] for s in shared]
                expected[a, b] = (len(shared), None if "flat" in (a, b) else np.corrcoef(x, y)[0, 1])
    got = return_correlations(spark.createDataFrame(rows, "product_id string, day date, close_price double")).collect()
    assert {(r.product_a, r.product_b): r.intervals for r in got} == {k: n for k, (n, _) in expected.items()} and len(got) == len(expected)
    assert all(same(r.correlation, expected[r.product_a, r.product_b][1]) for r in got)


def test_layouts_differ_by_field_names_only(spark):
    payloads = ['{"b":1,"a":null}', '{"a":2,"b":[],"a":3}', '{"A":1}', '{}', '[1]', None]
    texts = [f'{{"event_type":"candle","ingested_at":"2025-03-0{i + 1}T00:00:00"' + (f',"payload":{p}}}' if p else "}") for i, p in enumerate(payloads)]
    records = spark.createDataFrame([(0, i, t) for i, t in enumerate([*texts, texts[0], "{"])] + [(0, 0, texts[0])], "partition int, offset long, raw string")
    got = {tuple(r.fields) if r.fields is not None else None: (r.lacks, r.messages, r.first_seen.day, r.last_seen.day) for r in schema_variants(tag_events(records)).collect()}
    assert got == {("a", "b"): (["A"], 3, 1, 2), ("A",): (["a", "b"], 1, 3, 3), (): (["A", "a", "b"], 1, 4, 4), None: (None, 2, 5, 6)}
