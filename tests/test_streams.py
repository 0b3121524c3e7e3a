"""Streams against batch results over the same exported topic."""

from marketflow.operators import trades as T
from marketflow.plans import batch, streams
from marketflow.plans.silver import silver_candles, silver_products, silver_trades
from tests.compare import assert_same_rows


def test_raw_landing_keeps_one_row_per_record(spark, sf_tiny):
    landed = streams.land_bronze(spark, sf_tiny)
    assert landed.count() == landed.select("partition", "offset").distinct().count()
    assert landed.count() == batch.decode_records(spark, sf_tiny).count()


def test_trade_silver_stream_equals_batch(spark, sf_tiny):
    streamed = streams.build_trades_silver(spark, sf_tiny)
    assert_same_rows(streamed.collect(), silver_trades(spark, sf_tiny).select(*streamed.columns).collect(), "trades")


def test_streamed_summary_equals_batch(spark, sf_tiny):
    streamed = streams.stream_trade_summary(spark, sf_tiny)
    expected = batch.gold_trade_summary(spark, sf_tiny)
    assert_same_rows(streamed.collect(), expected.select(*streamed.columns).collect(), "summary")


def test_streamed_bars_equal_batch(spark, sf_tiny):
    streamed = streams.stream_ohlc_hourly(spark, sf_tiny)
    expected = batch.gold_ohlc_hourly(spark, sf_tiny)
    assert_same_rows(streamed.collect(), expected.select(*streamed.columns).collect(), "bars")


def test_restart_gives_uninterrupted_counts(spark, sf_tiny):
    counts = {r.table_name: r.row_count for r in streams.restart_streams_after_stop(spark, sf_tiny).collect()}
    assert counts["raw"] == batch.decode_records(spark, sf_tiny).count()
    assert counts["trades"] == silver_trades(spark, sf_tiny).count()


def test_restart_between_several_batches_loses_nothing(spark, sf_small):
    counts = {r.table_name: r.row_count for r in
              streams.restart_streams_after_stop(spark, sf_small, raw_files_per_batch=1).collect()}
    assert counts["raw"] == batch.decode_records(spark, sf_small).count()
    for table, rows in (("trades", silver_trades), ("candles", silver_candles), ("products", silver_products)):
        assert counts[table] == rows(spark, sf_small).count(), table


def test_incremental_refresh_equals_full(spark, sf_tiny):
    incremental = streams.refresh_gold_incremental(spark, sf_tiny, increments=2)
    full = T.trade_summary(silver_trades(spark, sf_tiny))
    assert_same_rows(incremental.collect(), full.select(*incremental.columns).collect(), "incremental")


def test_dedup_stream_has_one_row_per_trade(spark, sf_tiny):
    deduped = streams.stream_dedup_trades(spark, sf_tiny)
    distinct = silver_trades(spark, sf_tiny).select("product_id", "trade_id").distinct().count()
    assert deduped.count() == distinct == deduped.select("product_id", "trade_id").distinct().count()


def test_watermarked_windows_are_a_subset_of_batch_metrics(spark, sf_tiny):
    emitted = streams.stream_windowed_metrics_watermark(spark, sf_tiny).collect()
    full = {(r.product_id, r.window_start): r for r in batch.trading_metrics_15m(spark, sf_tiny).collect()}
    assert emitted and len(emitted) <= len(full)
    for row in emitted:
        whole = full[(row.product_id, row.window_start)]
        assert row.trade_count <= whole.trade_count
        assert row.window_end == whole.window_end


def test_landing_batches_hold_at_most_4500_records(spark, sf_small):
    from marketflow.plans.silver import broker_path
    from marketflow.sources.broker import MAX_RECORDS_PER_BATCH, read_broker_records
    from marketflow.sources.tables import new_workspace
    from marketflow.streaming.medallion import Layout, export_topic, start_raw_stream
    from marketflow.streaming.runner import finish

    layout = Layout(new_workspace(spark, "test-cap"))
    export_topic(read_broker_records(spark, broker_path(sf_small)), layout.topic)
    run = finish(start_raw_stream(spark, layout))
    assert run.batches >= 3 and max(run.input_rows) <= MAX_RECORDS_PER_BATCH
    assert sum(run.input_rows) == spark.read.parquet(layout.raw).count()


def test_micro_batches_store_changes_of_state(spark, tmp_path):
    import os

    from marketflow.streaming.runner import STATE_CHANGES, few_states, finish, write_stream

    spark.range(10).write.parquet(f"{tmp_path}/in")
    before = spark.conf.get(STATE_CHANGES, None)
    with few_states(spark, 1):
        rows = spark.readStream.schema("id long").parquet(f"{tmp_path}/in").dropDuplicates(["id"])
        query = write_stream(rows, f"{tmp_path}/out", f"{tmp_path}/checkpoint", "changes")
    finish(query)
    assert spark.conf.get(STATE_CHANGES, None) == before
    stored = os.listdir(f"{tmp_path}/checkpoint/state/0/0")
    assert "1.changelog" in stored and spark.read.parquet(f"{tmp_path}/out").count() == 10
