"""Approximate jobs against exact brute-force answers over the same rows."""

import math

from pyspark.sql import functions as F

from marketflow.plans import batch
from marketflow.plans.silver import silver_trades


def _within_rank(values, q, value, n):
    ordered = sorted(values)
    positions = [i for i, v in enumerate(ordered) if v == value]
    target = q * n
    return any(abs((i + 1) - target) <= 0.01 * n + 1 for i in positions)


def test_distinct_trades_estimate_within_five_percent(spark, sf_small):
    exact = {(r.product_id, r.trade_day): (r.rows, r.d) for r in
             silver_trades(spark, sf_small).where("trade_timestamp IS NOT NULL")
             .groupBy("product_id", F.to_date("trade_timestamp").alias("trade_day"))
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("trade_id").alias("d")).collect()}
    approx = {(r.product_id, r.trade_day): r for r in batch.approx_distinct_trades_daily(spark, sf_small).collect()}
    assert set(approx) == set(exact)
    for key, (rows, distinct) in exact.items():
        row = approx[key]
        assert row.rows == rows and 1 <= row.distinct_trades_approx <= rows
        assert abs(distinct - row.distinct_trades_approx) <= 0.05 * row.distinct_trades_approx


def test_price_quartiles_within_rank_error(spark, sf_small):
    prices = {}
    for r in (silver_trades(spark, sf_small).where("trade_timestamp IS NOT NULL")
              .select("product_id", F.date_trunc("hour", "trade_timestamp").alias("h"),
                      F.col("price").cast("double").alias("p")).collect()):
        prices.setdefault((r.product_id, r.h), []).append(r.p)
    result = batch.approx_price_quantiles_hourly(spark, sf_small).collect()
    assert len(result) == len(prices)
    for row in result:
        values = prices[(row.product_id, row.time_hour)]
        assert row.trades == len(values) and row.p25 <= row.p50 <= row.p75
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert _within_rank(values, q, v, len(values))
