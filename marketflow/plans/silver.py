"""Batch construction of the typed (silver) tables straight from an exported topic.

The streaming jobs in :mod:`marketflow.streaming` maintain the same tables
incrementally; these builders give analytical jobs the identical rows in one pass.
Records are tagged and projected to their route's fields before the one shuffle
that collapses repeated (partition, offset) copies, so only the needed fields move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow.functions.time import use_utc
from marketflow.operators.envelope import tag_events
from marketflow.operators.parse import parse_candles, parse_products, ticker_messages, trades_from_tickers
from marketflow.operators.quality import CANDLE_RULES, PRODUCT_RULES, TRADE_RULES, enforce
from marketflow.sources.broker import RECORD_KEY, read_broker_records, with_raw
from marketflow.sources.tables import read_table, table_path

BROKER_TABLE = "broker_records"
CAPTURE_TABLE = "capture_files"
RESPONSES_TABLE = "api_responses"


def broker_path(data_dir: str) -> str:
    return table_path(data_dir, BROKER_TABLE)


def tagged_records(spark: SparkSession, data_dir: str, distinct: bool = False) -> DataFrame:
    """Broker records with raw text, parsed document, event type and route."""
    use_utc(spark)
    records = read_broker_records(spark, broker_path(data_dir))
    if distinct:
        records = records.dropDuplicates(list(RECORD_KEY))
    return tag_events(with_raw(records))


def parsed_trades(tagged: DataFrame, with_lineage: bool = False) -> DataFrame:
    """Typed trades of distinct ticker records, before the rules."""
    keep = ("partition", "offset", "timestamp")
    tickers = ticker_messages(tagged, keep=keep).dropDuplicates(list(RECORD_KEY))
    trades = trades_from_tickers(tickers, keep=keep, with_position=with_lineage)
    return trades if with_lineage else trades.drop(*keep)


def parsed_candles(tagged: DataFrame) -> DataFrame:
    return parse_candles(tagged, keep=RECORD_KEY).dropDuplicates(list(RECORD_KEY)).drop(*RECORD_KEY)


def parsed_products(tagged: DataFrame) -> DataFrame:
    return parse_products(tagged, keep=RECORD_KEY).dropDuplicates(list(RECORD_KEY)).drop(*RECORD_KEY)


def silver_trades(spark: SparkSession, data_dir: str, with_lineage: bool = False) -> DataFrame:
    """Typed trades after the five trade rules (fail aborts, drops removed)."""
    return enforce(parsed_trades(tagged_records(spark, data_dir), with_lineage), TRADE_RULES)


def silver_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return enforce(parsed_candles(tagged_records(spark, data_dir)), CANDLE_RULES)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return enforce(parsed_products(tagged_records(spark, data_dir)), PRODUCT_RULES)


def capture_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, CAPTURE_TABLE)


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, RESPONSES_TABLE)

