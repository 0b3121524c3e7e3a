"""Typed silver rows from tagged envelopes (ticker trades, candles, product snapshots).

Every conversion is a ``try_cast``: text that cannot be converted becomes NULL and the
quality rules decide what happens to the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.functions.json import field
from marketflow.functions.schemas import (
    CANDLE_COLUMNS, PRODUCT_COLUMNS, PRODUCT_FIELDS, TRADE_COLUMNS, TRADE_PRICE_TYPE,
    TRADE_SIZE_TYPE, TRADES_WIRE_TYPE,
)
from marketflow.functions.time import epoch_seconds_to_timestamp, utc_timestamp




def ticker_messages(tagged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per ticker message: envelope fields, the quote and the raw trades list.

    ``keep`` names extra input columns (such as partition and offset) to carry along.
    """
    return (tagged.where(F.col("route") == "ticker")
            .select(*keep,
                    F.col("event_type"),
                    field(F.col("doc"), "$.product_id").alias("envelope_product_id"),
                    utc_timestamp(field(F.col("doc"), "$.ingested_at")).alias("ingested_at"),
                    field(F.col("doc"), "$.payload.best_ask").try_cast("double").alias("best_ask"),
                    field(F.col("doc"), "$.payload.best_bid").try_cast("double").alias("best_bid"),
                    field(F.col("doc"), "$.payload.trades", TRADES_WIRE_TYPE).alias("trades")))


def trades_from_tickers(tickers: DataFrame, keep: tuple[str, ...] = (),
                        price_type: str = TRADE_PRICE_TYPE, size_type: str = TRADE_SIZE_TYPE,
                        with_position: bool = False) -> DataFrame:
    """One typed row per element of each ticker's trades list.

    The trade's own product_id is used (no fallback to the envelope's).  Price is
    rounded half-up to ``price_type``; every poll's best bid and ask repeat on its trades.
    ``with_position`` adds ``trade_pos``, the element's index in the list.
    """
    exploded = tickers.select(*keep, "event_type", "ingested_at", "best_ask", "best_bid",
                              F.posexplode("trades").alias("trade_pos", "t"))
    t = F.col("t")
    columns = [
        F.col("event_type"), F.col("ingested_at"), F.col("best_ask"), F.col("best_bid"),
        t["ask"].alias("ask"), t["bid"].alias("bid"), t["exchange"].alias("exchange"),
        t["price"].try_cast(price_type).alias("price"),
        t["product_id"].alias("product_id"), t["side"].alias("side"),
        t["size"].try_cast(size_type).alias("size"),
        t["time"].alias("time"), t["trade_id"].alias("trade_id"),
        utc_timestamp(t["time"]).alias("trade_timestamp"),
    ]
    extra = [F.col("trade_pos")] if with_position else []
    return exploded.select(*keep, *columns, *extra)


def parse_trades(tagged: DataFrame, **kwargs) -> DataFrame:
    """Ticker envelopes to typed trade rows (no de-duplication, no rules)."""
    keep = kwargs.pop("keep", ())
    return trades_from_tickers(ticker_messages(tagged, keep=keep), keep=keep, **kwargs)


def parse_candles(tagged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Candle envelopes to typed one-minute candles; product_id comes from the envelope."""
    measures = {name: field(F.col("doc"), f"$.payload.{name}").try_cast("double")
                for name in ("close", "high", "low", "open", "volume")}
    columns = {
        "event_type": F.col("event_type"),
        "product_id": field(F.col("doc"), "$.product_id"),
        "ingested_at": utc_timestamp(field(F.col("doc"), "$.ingested_at")),
        "start": epoch_seconds_to_timestamp(field(F.col("doc"), "$.payload.start")),
        **measures,
    }
    return (tagged.where(F.col("route") == "candle")
            .select(*keep, *[columns[name].alias(name) for name in CANDLE_COLUMNS]))


def _product_field(name: str, data_type: str):
    raw = field(F.col("doc"), f"$.payload.{name}")
    if data_type == "string":
        return raw
    if data_type == "boolean":
        return field(F.col("doc"), f"$.payload.{name}", "boolean")
    if data_type == "timestamp":
        return utc_timestamp(raw)
    return raw.try_cast(data_type)


def parse_products(tagged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Product envelopes to the 25 kept, typed snapshot fields (only those are read)."""
    columns = {
        "event_type": F.col("event_type"),
        "ingested_at": utc_timestamp(field(F.col("doc"), "$.ingested_at")),
        **{name: _product_field(name, data_type) for name, data_type in PRODUCT_FIELDS},
    }
    return (tagged.where(F.col("route") == "product")
            .select(*keep, *[columns[name].alias(name) for name in PRODUCT_COLUMNS]))


__all__ = [
    "ticker_messages", "trades_from_tickers", "parse_trades", "parse_candles", "parse_products",
    "TRADE_COLUMNS",
]
