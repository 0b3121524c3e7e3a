"""Wire and typed layouts of the three event types.

The wire carries almost everything as text; the typed tables convert with
``try_cast`` so that bad text becomes NULL and the quality rules decide.
"""

from __future__ import annotations

# Fields of one trade inside a ticker payload (all text on the wire).
TRADE_FIELDS = ("ask", "bid", "exchange", "price", "product_id", "side", "size", "time", "trade_id")

TRADES_WIRE_TYPE = "array<struct<" + ",".join(f"{name}:string" for name in TRADE_FIELDS) + ">>"

# Fields of one one-minute candle payload (all text on the wire).
CANDLE_FIELDS = ("start", "low", "high", "open", "close", "volume")

# The 25 product payload fields kept in the typed table, alphabetical, with their typed
# column type.  "string" fields stay unchanged text; booleans are booleans on the wire.
PRODUCT_FIELDS = (
    ("approximate_quote_24h_volume", "decimal(18,2)"),
    ("base_currency_id", "string"),
    ("base_increment", "double"),
    ("base_max_size", "bigint"),
    ("base_min_size", "double"),
    ("base_name", "string"),
    ("new", "boolean"),
    ("new_at", "timestamp"),
    ("post_only", "boolean"),
    ("price", "double"),
    ("price_increment", "double"),
    ("price_percentage_change_24h", "decimal(18,8)"),
    ("product_id", "string"),
    ("product_type", "string"),
    ("product_venue", "string"),
    ("quote_currency_id", "string"),
    ("quote_display_symbol", "string"),
    ("quote_increment", "string"),
    ("quote_max_size", "string"),
    ("quote_min_size", "string"),
    ("quote_name", "string"),
    ("status", "string"),
    ("volume_24h", "decimal(28,10)"),
    ("volume_percentage_change_24h", "double"),
    ("watched", "boolean"),
)

TRADE_COLUMNS = (
    "event_type", "ingested_at", "best_ask", "best_bid", "ask", "bid", "exchange", "price",
    "product_id", "side", "size", "time", "trade_id", "trade_timestamp",
)

CANDLE_COLUMNS = ("event_type", "product_id", "ingested_at", "close", "high", "low", "open", "start", "volume")

PRODUCT_COLUMNS = ("event_type", "ingested_at") + tuple(name for name, _ in PRODUCT_FIELDS)

# Price and size types of typed trades.  Size is wide enough for sizes of 100 and more.
TRADE_PRICE_TYPE = "decimal(18,2)"
TRADE_SIZE_TYPE = "decimal(18,10)"
