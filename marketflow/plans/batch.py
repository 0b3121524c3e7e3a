"""Batch jobs over the exported topic, captured files and captured responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators import candles as C
from marketflow.operators import envelope as E
from marketflow.operators import indicators as I
from marketflow.operators import monitoring as M
from marketflow.operators import products as P
from marketflow.operators import responses as R
from marketflow.operators import trades as T
from marketflow.operators.history import trade_facts
from marketflow.operators.parse import ticker_messages
from marketflow.operators.quality import CANDLE_RULES, PRODUCT_RULES, TRADE_RULES, rule_report
from marketflow.operators.time_dim import time_dimension
from marketflow.plans.silver import (
    api_responses, capture_rows, parsed_candles, parsed_products, parsed_trades, silver_candles,
    silver_products, silver_trades, tagged_records,
)
from marketflow.sources.broker import decode_records as decode_broker
from marketflow.sources.broker import read_broker_records
from marketflow.plans.silver import broker_path
from marketflow.functions.time import use_utc
from marketflow.sources.tables import refreshed, shared_dir


# --- gold tables -----------------------------------------------------------------------

def gold_trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily buy and sell counts, volumes, notional values and volume shares per product; stored as gold_trade_summary."""
    return refreshed(T.trade_summary(silver_trades(spark, data_dir)), "gold_trade_summary")


def gold_ohlc_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly open, high, low, close and volume per product from every polled minute candle; stored as gold_ohlc_hourly."""
    return refreshed(C.ohlc_hourly(silver_candles(spark, data_dir)), "gold_ohlc_hourly")


def gold_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's newest snapshot with its highest best bid and ask ever quoted; stored as gold_market_summary."""
    return refreshed(P.market_summary(silver_products(spark, data_dir), silver_trades(spark, data_dir)), "gold_market_summary")


def gold_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts (UTC) of every typed trade's timestamp, for a time dimension; stored as gold_dim_time."""
    return refreshed(time_dimension(silver_trades(spark, data_dir)), "gold_dim_time")


def fact_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade once, with the product state and quote last known before it happened; stored as fact_trades."""
    polls = ticker_messages(tagged_records(spark, data_dir), keep=("partition", "offset")).drop("event_type", "trades")
    quotes = polls.withColumnRenamed("envelope_product_id", "product_id")
    trades = T.dedupe_trades(silver_trades(spark, data_dir))
    return refreshed(trade_facts(trades, silver_products(spark, data_dir), quotes, _eager_checkpoint), "fact_trades")


def dim_time_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time dimension plus the day of the week (Sunday = 1)."""
    return time_dimension(silver_trades(spark, data_dir), with_weekday=True)


def ohlc_hourly_open_as_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars whose close is the last candle's open, for tables kept under that convention."""
    return C.ohlc_hourly(silver_candles(spark, data_dir), close_from="open")


def ohlc_hourly_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars after keeping only the newest poll of each minute candle, so volume counts every minute once."""
    return C.ohlc_hourly_dedup(silver_candles(spark, data_dir))


def ohlc_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars per product from de-duplicated minute candles."""
    return C.ohlc_daily(silver_candles(spark, data_dir))


def candle_minute_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct candle minutes and missing minutes per product hour with any candle."""
    return C.candle_minute_gaps(silver_candles(spark, data_dir))


def hourly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close log returns between consecutive de-duplicated hourly bars per product."""
    return C.hourly_returns(C.ohlc_hourly_dedup(silver_candles(spark, data_dir)))


def chart_indicators_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-hour moving average with Bollinger bands and the 14-hour relative strength index of each hourly bar."""
    return I.chart_indicators(C.ohlc_hourly_dedup(silver_candles(spark, data_dir)))


def daily_return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely the daily returns of each pair of products move together."""
    return I.return_correlations(C.ohlc_daily(silver_candles(spark, data_dir)))


# --- trades ---------------------------------------------------------------------------

def trade_summary_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily buy and sell summary after collapsing trades delivered by several polls or re-sends."""
    return T.trade_summary_dedup(silver_trades(spark, data_dir))


def vwap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted average trade price per product and UTC day."""
    return T.vwap(silver_trades(spark, data_dir), "day")


def vwap_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted average trade price per product and UTC hour."""
    return T.vwap(silver_trades(spark, data_dir), "hour")


def trading_metrics_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary's measures, trade count and VWAP per product and 15-minute bucket."""
    return T.trading_metrics(silver_trades(spark, data_dir), "15 minutes")


def quote_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest best bid and highest best ask per product over all typed trades."""
    return P.quote_maxima(silver_trades(spark, data_dir))


def ohlc_from_trades_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars built from de-duplicated individual trades instead of the exchange's candles."""
    return T.ohlc_from_trades(silver_trades(spark, data_dir), "hour")


def buy_sell_imbalance_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly buy, sell and other volume and the order-flow imbalance per product."""
    return T.buy_sell_imbalance(silver_trades(spark, data_dir), "hour")


def top_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products with the highest traded notional on each UTC day."""
    return T.top_products_daily(T.trade_summary(silver_trades(spark, data_dir)))


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of numeric trade ids never captured, per product: trades missed between polls."""
    return T.trade_id_gaps(silver_trades(spark, data_dir))


def approx_distinct_trades_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct trades per product and day without de-duplicating the trade set."""
    return T.approx_distinct_trades(silver_trades(spark, data_dir))


def approx_price_quantiles_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles per product and hour."""
    return T.approx_price_quantiles(silver_trades(spark, data_dir))


def candle_trade_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly candle volume against captured trade volume (full outer match)."""
    candles = (C.ohlc_hourly_dedup(silver_candles(spark, data_dir))
               .select("product_id", "time_hour", F.col("hourly_volume").alias("candle_volume")))
    trades = (T.ohlc_from_trades(silver_trades(spark, data_dir), "hour")
              .select("product_id", "time_hour", F.col("volume").cast("double").alias("trade_volume"),
                      "trades"))
    joined = candles.join(trades, ["product_id", "time_hour"], "full_outer")
    return joined.select(
        "product_id", "time_hour", "candle_volume", "trade_volume",
        F.try_divide(F.col("trade_volume"), F.col("candle_volume")).alias("coverage"),
        F.coalesce(F.col("trades"), F.lit(0)).cast("bigint").alias("trades"))


#: Broker records whose trades one task matches with candles, about; a larger topic gets more tasks, not larger ones.
RECORDS_PER_TASK = 100_000


def trade_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated trades priced outside their minute's candle low-high range."""
    # De-duplication sorts whole rows, so it gets only the columns that it compares or that are needed later.
    every_trade = silver_trades(spark, data_dir).select(
        "product_id", "trade_id", "trade_timestamp", "price", "size", "ingested_at")
    every_candle = silver_candles(spark, data_dir).select(
        "product_id", "start", "low", "high", "ingested_at", "volume", "close")
    trades = (T.dedupe_trades(every_trade)
              .where(F.col("trade_timestamp").isNotNull())
              .withColumn("start", F.date_trunc("minute", "trade_timestamp")))
    candles = (C.dedupe_candles(every_candle)
               .where(F.col("low").isNotNull() & F.col("high").isNotNull())
               .select("product_id", "start", "low", "high"))
    price = F.col("price").cast("double")
    deviation = (F.when(price < F.col("low"), F.try_divide(F.col("low") - price, F.col("low")))
                 .otherwise(F.try_divide(price - F.col("high"), F.col("high"))))
    records = spark.read.parquet(broker_path(data_dir)).count()
    tasks = max(spark.sparkContext.defaultParallelism, records // RECORDS_PER_TASK)
    minutes = (tasks, "product_id", "start")
    return (trades.repartition(*minutes).join(candles.repartition(*minutes), ["product_id", "start"], "inner")
            .where((price < F.col("low")) | (price > F.col("high")))
            .select("product_id", "trade_id", "trade_timestamp", price.alias("price"), "low", "high",
                    deviation.alias("deviation")))


# --- products and rates ---------------------------------------------------------------

def latest_product_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's newest snapshot: the current state of the catalogue."""
    return P.latest_snapshot(silver_products(spark, data_dir))


def market_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and day, the day's last snapshot with that day's quote maxima."""
    return P.market_summary_daily(silver_products(spark, data_dir), silver_trades(spark, data_dir))


def product_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last snapshot time, snapshot count and latest currencies per product."""
    return P.product_first_seen(silver_products(spark, data_dir))


def product_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each product's trading state built from its snapshots."""
    return P.product_status_history(silver_products(spark, data_dir))


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rates between currencies of products that share a base or a quote currency."""
    return P.cross_rates(silver_products(spark, data_dir))


def cross_rates_transitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion rates between all connected currencies along the shortest chain of products."""
    return P.cross_rates_transitive(silver_products(spark, data_dir), checkpoint=_eager_checkpoint)


def notional_usd_daily(spark: SparkSession, data_dir: str, target: str = "USD") -> DataFrame:
    """Daily notional per product in its quote currency and converted into ``target``."""
    products = silver_products(spark, data_dir)
    summary = T.trade_summary(silver_trades(spark, data_dir))
    rates = P.cross_rates_transitive(products, checkpoint=_eager_checkpoint)
    return P.notional_in_currency(summary, P.latest_snapshot(products), rates, target)


def _eager_checkpoint(frame: DataFrame) -> DataFrame:
    """Cuts lineage by writing to the session's reliable checkpoint folder."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint(eager=True)


# --- raw records ----------------------------------------------------------------------

def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of each quality rule over the parsed trades, candles and products, with its action."""
    tagged = tagged_records(spark, data_dir)
    return (rule_report(parsed_trades(tagged), "trades", TRADE_RULES)
            .unionByName(rule_report(parsed_candles(tagged), "candles", CANDLE_RULES))
            .unionByName(rule_report(parsed_products(tagged), "products", PRODUCT_RULES)))


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker records with key and value as text beside topic, partition and offset, for inspection."""
    use_utc(spark)
    return decode_broker(read_broker_records(spark, broker_path(data_dir)))


def tag_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's event type and the route it takes in the fan-out."""
    return E.tag_event_type(tagged_records(spark, data_dir, distinct=True))


def route_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and bytes per route and hour of broker arrival: the mix of the multiplexed stream."""
    return E.route_counts_hourly(tagged_records(spark, data_dir, distinct=True))


def quarantine_unrouted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that reach no typed table, with the reason; stored as quarantine, so they stay visible outside the raw table."""
    records = tagged_records(spark, data_dir, distinct=True).drop("doc", "event_type", "route")
    return refreshed(E.quarantine_unrouted(records), "quarantine")


def sample_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """One example record per event type (lowest partition, then offset)."""
    return E.sample_per_type(tagged_records(spark, data_dir))


def discover_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every JSON field path per event type with the JSON types seen there and how many messages hold it."""
    records = tagged_records(spark, data_dir, distinct=True).drop("doc", "event_type", "route")
    return E.discover_schemas(records, checkpoint=_eager_checkpoint)


def register_schema_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload layout of each event type, with its volume and period, to catch changes of the exchange's API."""
    return E.schema_variants(tagged_records(spark, data_dir))


def messages_per_product_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of each type and trades per product and hour: load and skew across products."""
    return E.messages_per_product_hour(tagged_records(spark, data_dir, distinct=True))


def multiplex_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker records and captured files as one stream of envelopes, duplicates kept."""
    use_utc(spark)
    broker = read_broker_records(spark, broker_path(data_dir)).dropDuplicates(["partition", "offset"])
    return R.multiplex_feeds(broker, capture_rows(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range, distinct offsets and missing offsets per broker partition: the sign of lost data."""
    use_utc(spark)
    return M.offset_gaps(read_broker_records(spark, broker_path(data_dir)))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message texts the broker received on more than one offset, i.e. re-sent messages."""
    use_utc(spark)
    return M.duplicate_messages(read_broker_records(spark, broker_path(data_dir)))


def late_arrivals_daily(spark: SparkSession, data_dir: str, threshold_seconds: float = 600.0) -> DataFrame:
    """Messages, late messages and the greatest arrival lag per event type and day."""
    return M.late_arrivals_daily(tagged_records(spark, data_dir, distinct=True), threshold_seconds)


def ingest_lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of broker arrival lag per event type."""
    return M.ingest_lag_quantiles(tagged_records(spark, data_dir, distinct=True))


def spread_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid-ask spread statistics per product and hour from every ticker poll."""
    return M.spread_hourly(tagged_records(spark, data_dir, distinct=True))


# --- captured files and responses -----------------------------------------------------

def dedupe_capture_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One captured record per hub partition and sequence number, from the earliest-landed file."""
    return M.dedupe_capture_records(capture_rows(spark, data_dir))


def capture_file_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per captured file: records, landing delay and whether it only repeats an earlier file."""
    return M.capture_file_latency(capture_rows(spark, data_dir))


def api_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured responses and usable responses per feed, status and hour."""
    return M.api_error_summary(api_responses(spark, data_dir))


def responses_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured exchange responses as event envelopes: one per ticker or product, one per candle."""
    return R.responses_to_events(api_responses(spark, data_dir))


def wrap_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product snapshot bodies of captured responses wrapped into the event envelope text."""
    return R.wrap_envelope(api_responses(spark, data_dir), "product")


def responses_ohlc_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars straight from captured candle responses, latest fetch of each candle."""
    return R.responses_ohlc_hourly(api_responses(spark, data_dir))


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour candle volume per product from an autoregression on its hourly bars."""
    return C.forecast_next_hour(C.ohlc_hourly_dedup(silver_candles(spark, data_dir)))
