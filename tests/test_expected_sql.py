"""Spark jobs against independently written DuckDB SQL over the same raw tables."""

import os

import pytest

from marketflow.plans import batch, streams
from marketflow.plans import expected_sql as R
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (batch.gold_trade_summary, R.DAILY_TRADE_SUMMARY_SQL),
    (batch.trade_summary_dedup, R.DEDUPED_DAILY_TRADE_SUMMARY_SQL),
    (batch.vwap_daily, R.DAILY_VWAP_SQL),
    (batch.vwap_hourly, R.HOURLY_VWAP_SQL),
    (batch.trading_metrics_15m, R.FIFTEEN_MINUTE_METRICS_SQL),
    (batch.quote_maxima, R.QUOTE_MAXIMA_SQL),
    (batch.gold_dim_time, R.TIME_DIMENSION_SQL),
    (batch.dim_time_weekday, R.TIME_DIMENSION_WEEKDAY_SQL),
    (batch.gold_ohlc_hourly, R.HOURLY_OHLC_SQL),
    (batch.ohlc_hourly_open_as_close, R.HOURLY_OHLC_OPEN_AS_CLOSE_SQL),
    (batch.ohlc_hourly_dedup, R.HOURLY_OHLC_DEDUPED_SQL),
    (batch.candle_minute_gaps, R.CANDLE_MINUTE_GAPS_SQL),
    (batch.tag_event_type, R.TAGGED_ROUTES_SQL),
    (batch.route_counts_hourly, R.ROUTE_COUNTS_SQL),
    (batch.offset_gaps, R.OFFSET_GAPS_SQL),
    (batch.api_error_summary, R.API_ERROR_SUMMARY_SQL),
    (batch.latest_product_snapshot, R.LATEST_PRODUCT_SNAPSHOT_SQL),
    (batch.gold_market_summary, R.MARKET_SUMMARY_SQL),
    (batch.product_first_seen, R.PRODUCT_FIRST_SEEN_SQL),
    (batch.cross_rates, R.CROSS_RATES_SQL),
    (batch.market_summary_daily, R.MARKET_SUMMARY_DAILY_SQL),
    (batch.product_status_history, R.PRODUCT_STATUS_HISTORY_SQL),
    (batch.ohlc_from_trades_hourly, R.TRADE_BARS_SQL),
    (batch.buy_sell_imbalance_hourly, R.BUY_SELL_IMBALANCE_SQL),
    (batch.top_products_daily, R.TOP_PRODUCTS_DAILY_SQL),
    (batch.trade_id_gaps, R.TRADE_ID_GAPS_SQL),
    (batch.ohlc_daily, R.DAILY_OHLC_SQL),
    (batch.hourly_returns, R.HOURLY_RETURNS_SQL),
    (batch.trade_price_outliers, R.PRICE_OUTLIERS_SQL),
    (batch.quarantine_unrouted, R.QUARANTINE_SQL),
    (batch.sample_per_type, R.SAMPLE_PER_TYPE_SQL),
    (batch.duplicate_messages, R.DUPLICATE_MESSAGES_SQL),
    (batch.late_arrivals_daily, R.LATE_ARRIVALS_SQL),
    (batch.messages_per_product_hour, R.MESSAGES_PER_PRODUCT_HOUR_SQL),
    (batch.spread_hourly, R.SPREAD_HOURLY_SQL),
    (batch.dedupe_capture_records, R.DEDUPED_CAPTURE_SQL),
    (batch.capture_file_latency, R.CAPTURE_FILE_LATENCY_SQL),
    (batch.responses_ohlc_hourly, R.RESPONSE_BARS_SQL),
    (batch.expectation_report, R.EXPECTATION_REPORT_SQL),
    (batch.candle_trade_reconciliation, R.CANDLE_TRADE_RECONCILIATION_SQL),
    (batch.decode_records, R.DECODED_RECORDS_SQL),
    (batch.multiplex_feeds, R.MULTIPLEXED_FEEDS_SQL),
    (batch.cross_rates_transitive, R.TRANSITIVE_RATES_SQL),
    (batch.notional_usd_daily, R.NOTIONAL_USD_SQL),
    (batch.fact_trades, R.TRADE_FACTS_SQL),
    (batch.register_schema_variants, R.SCHEMA_VARIANTS_SQL),
]

STREAM_CASES = [
    (streams.land_bronze, R.RAW_TABLE_SQL),
    (streams.build_trades_silver, R.TRADES_SILVER_SQL),
    (streams.build_candles_silver, R.CANDLES_SILVER_SQL),
    (streams.build_products_silver, R.PRODUCTS_SILVER_SQL),
    (streams.stream_latest_quote, R.LATEST_QUOTE_SQL),
    (streams.stream_market_summary, R.STREAMED_MARKET_SUMMARY_SQL),
    (streams.stream_trade_summary, R.DAILY_TRADE_SUMMARY_SQL),
    (streams.stream_ohlc_hourly, R.HOURLY_OHLC_SQL),
    (streams.backfill_gold_dates, R.BACKFILLED_DAYS_SQL),
    (streams.land_capture_files, R.LANDED_CAPTURE_SQL),
    (streams.land_responses_as_capture, R.LANDED_RESPONSES_SQL),
    (streams.build_trades_silver_from_capture, R.CAPTURED_TRADES_SQL),
    (streams.responses_to_gold, R.RESPONSE_TRADE_SUMMARY_SQL),
    (streams.publish_events, R.PUBLISHED_PER_TYPE_SQL),
    (streams.restart_streams_after_stop, R.RESTARTED_TABLE_COUNTS_SQL),
    (streams.land_live_topic, R.READ_POSITIONS_SQL),
    (streams.run_medallion, R.MEDALLION_TABLE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, job, sql, scale):
    data_dir = f"{data_root}/{scale}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    frame = job(spark, data_dir)
    expected = duckdb_rows(data_dir, sql, frame.columns)
    assert_same_rows(frame.collect(), expected, job.__name__)


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[job.__name__ for job, _ in STREAM_CASES])
def test_stream_matches_expected_sql(spark, sf_tiny, job, sql):
    frame = job(spark, sf_tiny)
    expected = duckdb_rows(sf_tiny, sql, frame.columns)
    assert_same_rows(frame.collect(), expected, job.__name__)


def test_products_silver_matches_expected_sql(spark, sf_small):
    from marketflow.plans.silver import silver_products
    frame = silver_products(spark, sf_small)
    expected = duckdb_rows(sf_small, R.PRODUCTS_SILVER_SQL, frame.columns)
    assert_same_rows(frame.collect(), expected, "products")


def test_first_arrival_stream_matches_expected_sql(spark, sf_small):
    from marketflow.plans import streams
    frame = streams.stream_dedup_trades(spark, sf_small)
    expected = duckdb_rows(sf_small, R.FIRST_ARRIVAL_TRADES_SQL, frame.columns)
    assert_same_rows(frame.collect(), expected, "stream_dedup_trades")
