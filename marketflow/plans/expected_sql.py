"""Expected results of several jobs, stated as SQL (DuckDB dialect).

Each constant is written independently of the Spark code, straight from the raw
tables registered as views under their own names (``broker_records``,
``capture_files``, ``api_responses``); the tests compare the Spark jobs with them.
JSON is parsed with DuckDB's own functions, so the comparison also checks the
envelope parsing.  Double sums may differ in the last bits because of order.
"""

from __future__ import annotations

# The raw tables with their zoned timestamps as naive UTC timestamps, as Spark returns them.
_BROKER = """(SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
    "timestampType" FROM broker_records)"""
_CAPTURE_FILES = """(SELECT file_path, timezone('UTC', file_modified) AS file_modified, sequence_number, "offset",
    timezone('UTC', enqueued_time) AS enqueued_time, body FROM capture_files)"""
_RESPONSES = """(SELECT event_type, product_id, timezone('UTC', fetched_at) AS fetched_at, status, body
    FROM api_responses)"""

# One row per (partition, offset), value as text, parsed JSON and the exact event type.
_TAGGED = """
records AS (
    SELECT "partition", "offset", "timestamp", value, try(decode(value)) AS raw
    FROM {_BROKER}
    QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1
),
docs AS (
    SELECT *, CASE WHEN coalesce(json_valid(raw), false)
                   THEN CASE WHEN json_type(raw) = 'OBJECT' THEN CAST(raw AS JSON) END END AS j
    FROM records
),
tagged AS (
    SELECT *, CASE WHEN json_type(j, '$.event_type') = 'VARCHAR' THEN j ->> '$.event_type' END AS event_type
    FROM docs
)"""

# Typed trades of ticker messages, then the trade rules (drop rules applied).
_TRADES = _TAGGED + """,
tickers AS (
    SELECT event_type, TRY_CAST(j ->> '$.ingested_at' AS TIMESTAMP) AS ingested_at,
           TRY_CAST(j ->> '$.payload.best_ask' AS DOUBLE) AS best_ask,
           TRY_CAST(j ->> '$.payload.best_bid' AS DOUBLE) AS best_bid,
           CASE WHEN json_type(j, '$.payload.trades') = 'ARRAY'
                THEN json_extract(j, '$.payload.trades[*]') END AS trade_list
    FROM tagged WHERE event_type = 'ticker'
),
parsed_trades AS (
    SELECT event_type, ingested_at, best_ask, best_bid,
           t ->> 'ask' AS ask, t ->> 'bid' AS bid, t ->> 'exchange' AS exchange,
           TRY_CAST(t ->> 'price' AS DECIMAL(18,2)) AS price, t ->> 'product_id' AS product_id,
           t ->> 'side' AS side, TRY_CAST(t ->> 'size' AS DECIMAL(18,10)) AS size,
           t ->> 'time' AS "time", t ->> 'trade_id' AS trade_id,
           TRY_CAST(t ->> 'time' AS TIMESTAMP) AS trade_timestamp
    FROM tickers, unnest(trade_list) AS u(t)
),
trades AS (
    SELECT * FROM parsed_trades
    WHERE product_id IS NOT NULL AND price IS NOT NULL AND coalesce(size > 0, false)
)"""

_CANDLES = _TAGGED + """,
candles AS (
    SELECT event_type, j ->> '$.product_id' AS product_id,
           TRY_CAST(j ->> '$.ingested_at' AS TIMESTAMP) AS ingested_at,
           TRY_CAST(j ->> '$.payload.close' AS DOUBLE) AS close,
           TRY_CAST(j ->> '$.payload.high' AS DOUBLE) AS high,
           TRY_CAST(j ->> '$.payload.low' AS DOUBLE) AS low,
           TRY_CAST(j ->> '$.payload.open' AS DOUBLE) AS open,
           make_timestamp(CAST(TRY_CAST(j ->> '$.payload.start' AS DECIMAL(38,6)) * 1000000 AS BIGINT)) AS start,
           TRY_CAST(j ->> '$.payload.volume' AS DOUBLE) AS volume
    FROM tagged WHERE event_type = 'candle'
)"""

_PRODUCTS = _TAGGED + """,
products AS (
    SELECT event_type, TRY_CAST(j ->> '$.ingested_at' AS TIMESTAMP) AS ingested_at,
           j ->> '$.payload.product_id' AS product_id,
           TRY_CAST(j ->> '$.payload.price' AS DOUBLE) AS price,
           j ->> '$.payload.status' AS status,
           j ->> '$.payload.base_currency_id' AS base_currency_id,
           j ->> '$.payload.quote_currency_id' AS quote_currency_id,
           TRY_CAST(j ->> '$.payload.volume_24h' AS DECIMAL(28,10)) AS volume_24h
    FROM tagged WHERE event_type = 'product'
)"""


def _summary(source: str, day: str, keys: str) -> str:
    return f"""
SELECT {keys}, {day},
       CAST(count(*) FILTER (WHERE side = 'BUY') AS BIGINT) AS buy_trades_count,
       CAST(count(*) FILTER (WHERE side = 'SELL') AS BIGINT) AS sell_trades_count,
       CAST(sum(size) AS DECIMAL(28,10)) AS total_volume,
       CAST(sum(size) FILTER (WHERE side = 'BUY') AS DECIMAL(28,10)) AS buy_volume,
       CAST(sum(size) FILTER (WHERE side = 'SELL') AS DECIMAL(28,10)) AS sell_volume,
       CAST(sum(CAST(price AS DECIMAL(38,2)) * size) FILTER (WHERE side = 'BUY') AS DECIMAL(38,12)) AS buy_trade_value,
       CAST(sum(CAST(price AS DECIMAL(38,2)) * size) FILTER (WHERE side = 'SELL') AS DECIMAL(38,12)) AS sell_trade_value,
       CAST(sum(size) FILTER (WHERE side = 'BUY') AS DOUBLE) / NULLIF(CAST(sum(size) AS DOUBLE), 0) AS buy_percentage,
       CAST(sum(size) FILTER (WHERE side = 'SELL') AS DOUBLE) / NULLIF(CAST(sum(size) AS DOUBLE), 0) AS sell_percentage
FROM {source}
GROUP BY ALL"""


DAILY_TRADE_SUMMARY_SQL = "WITH" + _TRADES + _summary(
    "trades", "CAST(trade_timestamp AS DATE) AS trade_day", "product_id")

DEDUPED_DAILY_TRADE_SUMMARY_SQL = "WITH" + _TRADES + """,
deduped AS (
    SELECT * FROM trades
    QUALIFY row_number() OVER (PARTITION BY product_id, trade_id
        ORDER BY ingested_at DESC NULLS LAST, price ASC, size ASC, trade_timestamp ASC NULLS LAST) = 1
)""" + _summary("deduped", "CAST(trade_timestamp AS DATE) AS trade_day", "product_id")


def _vwap(unit: str) -> str:
    return "WITH" + _TRADES + f"""
SELECT product_id, date_trunc('{unit}', trade_timestamp) AS bucket_start,
       CAST(sum(size) AS DECIMAL(28,10)) AS volume,
       CAST(sum(CAST(price AS DECIMAL(38,2)) * size) AS DOUBLE) / NULLIF(CAST(sum(size) AS DOUBLE), 0) AS vwap
FROM trades WHERE trade_timestamp IS NOT NULL
GROUP BY ALL"""


DAILY_VWAP_SQL = _vwap("day")
HOURLY_VWAP_SQL = _vwap("hour")

FIFTEEN_MINUTE_METRICS_SQL = "WITH" + _TRADES + """,
bucketed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, trade_timestamp, TIMESTAMP '1970-01-01') AS window_start
    FROM trades WHERE trade_timestamp IS NOT NULL
),
summary AS (""" + _summary("bucketed", "window_start", "product_id") + """
),
extra AS (
    SELECT product_id, window_start, CAST(count(*) AS BIGINT) AS trade_count,
           CAST(sum(CAST(price AS DECIMAL(38,2)) * size) AS DOUBLE) / NULLIF(CAST(sum(size) AS DOUBLE), 0) AS vwap
    FROM bucketed GROUP BY ALL
)
SELECT s.product_id, s.window_start, s.window_start + INTERVAL 15 MINUTE AS window_end, e.trade_count,
       buy_trades_count, sell_trades_count, total_volume, buy_volume, sell_volume, buy_trade_value,
       sell_trade_value, buy_percentage, sell_percentage, e.vwap
FROM summary s JOIN extra e USING (product_id, window_start)"""

QUOTE_MAXIMA_SQL = "WITH" + _TRADES + """
SELECT product_id, max(best_bid) AS max_bid, max(best_ask) AS max_ask FROM trades GROUP BY product_id"""

TIME_DIMENSION_SQL = "WITH" + _TRADES + """
SELECT trade_id, trade_timestamp, CAST(trade_timestamp AS DATE) AS date,
       CAST(year(trade_timestamp) AS INTEGER) AS year, CAST(month(trade_timestamp) AS INTEGER) AS month,
       CAST(day(trade_timestamp) AS INTEGER) AS day, CAST(hour(trade_timestamp) AS INTEGER) AS hour,
       CAST(minute(trade_timestamp) AS INTEGER) AS minute
FROM trades"""

TIME_DIMENSION_WEEKDAY_SQL = "WITH" + _TRADES + """
SELECT trade_id, trade_timestamp, CAST(trade_timestamp AS DATE) AS date,
       CAST(year(trade_timestamp) AS INTEGER) AS year, CAST(month(trade_timestamp) AS INTEGER) AS month,
       CAST(day(trade_timestamp) AS INTEGER) AS day, CAST(hour(trade_timestamp) AS INTEGER) AS hour,
       CAST(minute(trade_timestamp) AS INTEGER) AS minute,
       CAST(dayofweek(trade_timestamp) + 1 AS INTEGER) AS weekday
FROM trades"""


def _ohlc(source: str, close_col: str) -> str:
    return f"""
ranked AS (
    SELECT *, date_trunc('hour', start) AS time_hour,
           row_number() OVER (PARTITION BY product_id, date_trunc('hour', start)
                              ORDER BY start ASC, ingested_at DESC NULLS LAST, open DESC NULLS LAST) AS first_rank,
           row_number() OVER (PARTITION BY product_id, date_trunc('hour', start)
                              ORDER BY start DESC, ingested_at DESC NULLS LAST, {close_col} DESC NULLS LAST) AS last_rank
    FROM {source}
)
SELECT time_hour, product_id,
       max(open) FILTER (WHERE first_rank = 1) AS open_price,
       max(high) AS high_price, min(low) AS low_price,
       max({close_col}) FILTER (WHERE last_rank = 1) AS close_price,
       sum(volume) AS hourly_volume
FROM ranked GROUP BY time_hour, product_id"""


HOURLY_OHLC_SQL = "WITH" + _CANDLES + "," + _ohlc("candles", "close")
HOURLY_OHLC_OPEN_AS_CLOSE_SQL = "WITH" + _CANDLES + "," + _ohlc("candles", "open")
HOURLY_OHLC_DEDUPED_SQL = "WITH" + _CANDLES + """,
deduped AS (
    SELECT * FROM candles
    QUALIFY row_number() OVER (PARTITION BY product_id, start
        ORDER BY ingested_at DESC NULLS LAST, volume DESC NULLS LAST, close DESC NULLS LAST) = 1
),""" + _ohlc("deduped", "close")

CANDLE_MINUTE_GAPS_SQL = "WITH" + _CANDLES + """
SELECT product_id, date_trunc('hour', start) AS time_hour,
       CAST(count(DISTINCT start) AS INTEGER) AS candles_present,
       CAST(60 - count(DISTINCT start) AS INTEGER) AS minutes_missing
FROM candles WHERE start IS NOT NULL GROUP BY ALL"""

TAGGED_ROUTES_SQL = "WITH" + _TAGGED + """
SELECT "partition", "offset", event_type,
       CASE WHEN event_type IN ('ticker', 'candle', 'product') THEN event_type ELSE 'unrouted' END AS route
FROM tagged"""

ROUTE_COUNTS_SQL = "WITH" + _TAGGED + """
SELECT CASE WHEN event_type IN ('ticker', 'candle', 'product') THEN event_type ELSE 'unrouted' END AS route,
       date_trunc('hour', "timestamp") AS hour,
       CAST(count(*) AS BIGINT) AS messages, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes
FROM tagged GROUP BY ALL"""

OFFSET_GAPS_SQL = """
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       CAST(count(DISTINCT "offset") AS BIGINT) AS records,
       CAST(max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS BIGINT) AS missing
FROM {_BROKER} GROUP BY "partition" """

API_ERROR_SUMMARY_SQL = """
SELECT event_type, status, date_trunc('hour', fetched_at) AS fetch_hour,
       CAST(count(*) AS BIGINT) AS responses,
       CAST(count(*) FILTER (WHERE status = 200 AND body_type = 'OBJECT'
             AND (event_type <> 'candle' OR coalesce(candle_count > 0, false))) AS BIGINT) AS usable
FROM (
    SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) END AS body_type,
           CASE WHEN coalesce(json_valid(body), false) THEN
               CASE WHEN json_type(body, '$.candles') = 'ARRAY' THEN json_array_length(body, '$.candles') END
           END AS candle_count
    FROM {_RESPONSES}
) GROUP BY ALL"""


_BIGINT_TEXT = "CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS BIGINT) END"

# All 25 kept product fields with their typed column types.
_PRODUCTS_TYPED = _TAGGED + """,
typed_products AS (
    SELECT event_type, TRY_CAST(j ->> '$.ingested_at' AS TIMESTAMP) AS ingested_at,
           TRY_CAST(j ->> '$.payload.approximate_quote_24h_volume' AS DECIMAL(18,2)) AS approximate_quote_24h_volume,
           j ->> '$.payload.base_currency_id' AS base_currency_id,
           TRY_CAST(j ->> '$.payload.base_increment' AS DOUBLE) AS base_increment,
           """ + _BIGINT_TEXT.format(x="j ->> '$.payload.base_max_size'") + """ AS base_max_size,
           TRY_CAST(j ->> '$.payload.base_min_size' AS DOUBLE) AS base_min_size,
           j ->> '$.payload.base_name' AS base_name,
           TRY_CAST(j ->> '$.payload.new' AS BOOLEAN) AS new,
           TRY_CAST(j ->> '$.payload.new_at' AS TIMESTAMP) AS new_at,
           TRY_CAST(j ->> '$.payload.post_only' AS BOOLEAN) AS post_only,
           TRY_CAST(j ->> '$.payload.price' AS DOUBLE) AS price,
           TRY_CAST(j ->> '$.payload.price_increment' AS DOUBLE) AS price_increment,
           TRY_CAST(j ->> '$.payload.price_percentage_change_24h' AS DECIMAL(18,8)) AS price_percentage_change_24h,
           j ->> '$.payload.product_id' AS product_id,
           j ->> '$.payload.product_type' AS product_type,
           j ->> '$.payload.product_venue' AS product_venue,
           j ->> '$.payload.quote_currency_id' AS quote_currency_id,
           j ->> '$.payload.quote_display_symbol' AS quote_display_symbol,
           j ->> '$.payload.quote_increment' AS quote_increment,
           j ->> '$.payload.quote_max_size' AS quote_max_size,
           j ->> '$.payload.quote_min_size' AS quote_min_size,
           j ->> '$.payload.quote_name' AS quote_name,
           j ->> '$.payload.status' AS status,
           TRY_CAST(j ->> '$.payload.volume_24h' AS DECIMAL(28,10)) AS volume_24h,
           TRY_CAST(j ->> '$.payload.volume_percentage_change_24h' AS DOUBLE) AS volume_percentage_change_24h,
           TRY_CAST(j ->> '$.payload.watched' AS BOOLEAN) AS watched
    FROM tagged WHERE event_type = 'product'
),
newest_products AS (
    SELECT * FROM typed_products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingested_at DESC NULLS LAST, price DESC NULLS LAST) = 1
)"""

_SNAPSHOT_SELECT = """
SELECT product_id, event_type, ingested_at AS updated_at, approximate_quote_24h_volume, base_currency_id,
       base_increment, base_max_size, base_min_size, base_name, new, new_at, post_only, price, price_increment,
       price_percentage_change_24h, product_type, product_venue, quote_currency_id, quote_display_symbol,
       quote_increment, quote_max_size, quote_min_size, quote_name, status, volume_24h,
       volume_percentage_change_24h, watched"""

PRODUCTS_SILVER_SQL = "WITH" + _PRODUCTS_TYPED + "\nSELECT * FROM typed_products"

LATEST_PRODUCT_SNAPSHOT_SQL = "WITH" + _PRODUCTS_TYPED + _SNAPSHOT_SELECT + "\nFROM newest_products"

MARKET_SUMMARY_SQL = "WITH" + _PRODUCTS_TYPED + "," + _TRADES[len(_TAGGED) + 1:] + """,
maxima AS (SELECT product_id, max(best_bid) AS max_bid, max(best_ask) AS max_ask FROM trades GROUP BY product_id)
""" + _SNAPSHOT_SELECT + """, max_bid, max_ask
FROM newest_products JOIN maxima USING (product_id)"""

PRODUCT_FIRST_SEEN_SQL = "WITH" + _PRODUCTS_TYPED + """
SELECT p.product_id, min(p.ingested_at) AS first_seen, max(p.ingested_at) AS last_seen,
       CAST(count(*) AS BIGINT) AS snapshots, any_value(n.base_currency_id) AS base_currency_id,
       any_value(n.quote_currency_id) AS quote_currency_id
FROM typed_products p JOIN newest_products n USING (product_id)
GROUP BY p.product_id"""

_LATEST_PRICES = """,
latest_prices AS (
    SELECT product_id, base_currency_id AS base, quote_currency_id AS quote, price
    FROM typed_products
    WHERE price > 0 AND product_id IS NOT NULL AND base_currency_id IS NOT NULL AND quote_currency_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingested_at DESC NULLS LAST, price DESC) = 1
)"""

CROSS_RATES_SQL = "WITH" + _PRODUCTS_TYPED + _LATEST_PRICES + """
SELECT a.base AS from_currency, b.base AS to_currency, a.quote AS via_currency, a.price / b.price AS rate
FROM latest_prices a JOIN latest_prices b ON a.quote = b.quote AND a.product_id <> b.product_id
UNION ALL
SELECT a.quote, b.quote, a.base, b.price / a.price
FROM latest_prices a JOIN latest_prices b ON a.base = b.base AND a.product_id <> b.product_id"""

MARKET_SUMMARY_DAILY_SQL = "WITH" + _PRODUCTS_TYPED + "," + _TRADES[len(_TAGGED) + 1:] + """,
day_snapshots AS (
    SELECT product_id, CAST(ingested_at AS DATE) AS day, ingested_at AS updated_at, price, status, volume_24h
    FROM typed_products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, CAST(ingested_at AS DATE)
                               ORDER BY ingested_at DESC NULLS LAST, price DESC NULLS LAST) = 1
),
day_quotes AS (
    SELECT product_id, CAST(ingested_at AS DATE) AS day, max(best_bid) AS max_bid, max(best_ask) AS max_ask
    FROM trades GROUP BY ALL
)
SELECT product_id, day, updated_at, price, status, volume_24h, max_bid, max_ask
FROM day_snapshots JOIN day_quotes USING (product_id, day)"""

PRODUCT_STATUS_HISTORY_SQL = "WITH" + _PRODUCTS_TYPED + """,
ordered AS (
    SELECT product_id, ingested_at, status, new, post_only, watched,
           row_number() OVER (PARTITION BY product_id ORDER BY ingested_at, price DESC NULLS LAST,
               status NULLS FIRST, new NULLS FIRST, post_only NULLS FIRST, watched NULLS FIRST) AS seq
    FROM typed_products WHERE product_id IS NOT NULL AND ingested_at IS NOT NULL
),
flagged AS (
    SELECT *, CASE WHEN lag(seq) OVER w IS NULL
                     OR (lag(status) OVER w IS DISTINCT FROM status) OR (lag(new) OVER w IS DISTINCT FROM new)
                     OR (lag(post_only) OVER w IS DISTINCT FROM post_only)
                     OR (lag(watched) OVER w IS DISTINCT FROM watched) THEN 1 ELSE 0 END AS starts
    FROM ordered WINDOW w AS (PARTITION BY product_id ORDER BY seq)
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY product_id ORDER BY seq) AS run FROM flagged),
spans AS (
    SELECT product_id, run, any_value(status) AS status, any_value(new) AS new,
           any_value(post_only) AS post_only, any_value(watched) AS watched,
           min(ingested_at) AS valid_from, CAST(count(*) AS BIGINT) AS snapshots
    FROM runs GROUP BY product_id, run
)
SELECT product_id, status, new, post_only, watched, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY run) AS valid_to, snapshots
FROM spans"""


_DEDUPED_TRADES = _TRADES + """,
deduped AS (
    SELECT * FROM trades
    QUALIFY row_number() OVER (PARTITION BY product_id, trade_id
        ORDER BY ingested_at DESC NULLS LAST, price ASC, size ASC, trade_timestamp ASC NULLS LAST) = 1
)"""

TRADE_BARS_SQL = "WITH" + _DEDUPED_TRADES + """,
timed AS (
    SELECT *, date_trunc('hour', trade_timestamp) AS time_hour,
           TRY_CAST(trade_id AS DECIMAL(38,0)) AS id_number
    FROM deduped WHERE trade_timestamp IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id, time_hour
                                 ORDER BY trade_timestamp ASC, id_number ASC NULLS FIRST) AS first_rank,
              row_number() OVER (PARTITION BY product_id, time_hour
                                 ORDER BY trade_timestamp DESC, id_number DESC NULLS LAST) AS last_rank
    FROM timed
)
SELECT product_id, time_hour, max(price) FILTER (WHERE first_rank = 1) AS open_price, max(price) AS high_price,
       min(price) AS low_price, max(price) FILTER (WHERE last_rank = 1) AS close_price,
       CAST(sum(size) AS DECIMAL(28,10)) AS volume, CAST(count(*) AS BIGINT) AS trades
FROM ranked GROUP BY product_id, time_hour"""

BUY_SELL_IMBALANCE_SQL = "WITH" + _DEDUPED_TRADES + """,
bars AS (
    SELECT product_id, date_trunc('hour', trade_timestamp) AS time_hour,
           CAST(coalesce(sum(size) FILTER (WHERE side = 'BUY'), 0) AS DECIMAL(28,10)) AS buy_volume,
           CAST(coalesce(sum(size) FILTER (WHERE side = 'SELL'), 0) AS DECIMAL(28,10)) AS sell_volume,
           CAST(coalesce(sum(size) FILTER (WHERE side IS NULL OR side NOT IN ('BUY', 'SELL')), 0) AS DECIMAL(28,10))
               AS other_volume
    FROM deduped WHERE trade_timestamp IS NOT NULL GROUP BY ALL
)
SELECT *, (CAST(buy_volume AS DOUBLE) - CAST(sell_volume AS DOUBLE))
          / NULLIF(CAST(buy_volume AS DOUBLE) + CAST(sell_volume AS DOUBLE), 0) AS imbalance
FROM bars"""

TOP_PRODUCTS_DAILY_SQL = "WITH" + _TRADES + """,
summary AS (""" + _summary("trades", "CAST(trade_timestamp AS DATE) AS trade_day", "product_id") + """
),
ranked AS (
    SELECT trade_day, product_id,
           CAST(coalesce(buy_trade_value, 0) + coalesce(sell_trade_value, 0) AS DECIMAL(38,12)) AS notional,
           total_volume
    FROM summary WHERE trade_day IS NOT NULL
)
SELECT trade_day, CAST(row_number() OVER (PARTITION BY trade_day ORDER BY notional DESC, product_id) AS INTEGER) AS rank,
       product_id, notional, total_volume
FROM ranked
QUALIFY rank <= 5"""

TRADE_ID_GAPS_SQL = "WITH" + _TRADES + """,
ids AS (
    SELECT DISTINCT product_id, CAST(trade_id AS BIGINT) AS id FROM trades
    WHERE regexp_full_match(trade_id, '[+-]?[0-9]+') AND TRY_CAST(trade_id AS BIGINT) IS NOT NULL
),
nexts AS (SELECT product_id, id, lead(id) OVER (PARTITION BY product_id ORDER BY id) AS next_id FROM ids)
SELECT product_id, id AS after_id, next_id AS before_id, next_id - id - 1 AS missing
FROM nexts WHERE next_id - id > 1"""

_DEDUPED_CANDLES = _CANDLES + """,
deduped_candles AS (
    SELECT * FROM candles
    QUALIFY row_number() OVER (PARTITION BY product_id, start
        ORDER BY ingested_at DESC NULLS LAST, volume DESC NULLS LAST, close DESC NULLS LAST) = 1
)"""

DAILY_OHLC_SQL = "WITH" + _DEDUPED_CANDLES + """,
ranked AS (
    SELECT *, CAST(start AS DATE) AS day,
           row_number() OVER (PARTITION BY product_id, CAST(start AS DATE) ORDER BY start ASC) AS first_rank,
           row_number() OVER (PARTITION BY product_id, CAST(start AS DATE) ORDER BY start DESC) AS last_rank
    FROM deduped_candles WHERE start IS NOT NULL
)
SELECT product_id, day, max(open) FILTER (WHERE first_rank = 1) AS open_price, max(high) AS high_price,
       min(low) AS low_price, max(close) FILTER (WHERE last_rank = 1) AS close_price, sum(volume) AS volume,
       CAST(count(*) AS BIGINT) AS candles
FROM ranked GROUP BY product_id, day"""

HOURLY_RETURNS_SQL = HOURLY_OHLC_DEDUPED_SQL.replace("\nSELECT time_hour, product_id,", ",\nbars AS (SELECT time_hour, product_id,", 1) \
    + """),
paired AS (
    SELECT product_id, time_hour, close_price,
           lag(time_hour) OVER (PARTITION BY product_id ORDER BY time_hour) AS prev_hour,
           lag(close_price) OVER (PARTITION BY product_id ORDER BY time_hour) AS prev_close
    FROM bars WHERE time_hour IS NOT NULL
)
SELECT product_id, time_hour, prev_hour,
       CAST((epoch(time_hour) - epoch(prev_hour)) / 3600 AS INTEGER) AS hours_apart,
       CASE WHEN close_price > 0 AND prev_close > 0 THEN ln(close_price / prev_close) END AS log_return
FROM paired WHERE prev_hour IS NOT NULL"""

PRICE_OUTLIERS_SQL = "WITH" + _DEDUPED_TRADES + "," + _DEDUPED_CANDLES[len(_TAGGED) + 1:] + """
SELECT t.product_id, t.trade_id, t.trade_timestamp, CAST(t.price AS DOUBLE) AS price, c.low, c.high,
       CASE WHEN CAST(t.price AS DOUBLE) < c.low THEN (c.low - CAST(t.price AS DOUBLE)) / c.low
            ELSE (CAST(t.price AS DOUBLE) - c.high) / c.high END AS deviation
FROM deduped t JOIN deduped_candles c
  ON t.product_id = c.product_id AND c.start = date_trunc('minute', t.trade_timestamp)
WHERE c.low IS NOT NULL AND c.high IS NOT NULL
  AND (CAST(t.price AS DOUBLE) < c.low OR CAST(t.price AS DOUBLE) > c.high)"""

FIRST_ARRIVAL_TRADES_SQL = _TAGGED.join(["WITH", ""]) + """,
ticker_rows AS (
    SELECT "timestamp", "partition", "offset", TRY_CAST(j ->> '$.ingested_at' AS TIMESTAMP) AS ingested_at,
           TRY_CAST(j ->> '$.payload.best_ask' AS DOUBLE) AS best_ask,
           TRY_CAST(j ->> '$.payload.best_bid' AS DOUBLE) AS best_bid,
           CASE WHEN json_type(j, '$.payload.trades') = 'ARRAY'
                THEN json_extract(j, '$.payload.trades[*]') END AS trade_list
    FROM tagged WHERE event_type = 'ticker'
),
positioned AS (
    SELECT "timestamp", "partition", "offset", ingested_at, best_ask, best_bid,
           unnest(trade_list) AS t, generate_subscripts(trade_list, 1) AS pos
    FROM ticker_rows
),
typed AS (
    SELECT "timestamp", "partition", "offset", pos, ingested_at, best_ask, best_bid,
           t ->> 'product_id' AS product_id, t ->> 'trade_id' AS trade_id,
           TRY_CAST(t ->> 'time' AS TIMESTAMP) AS trade_timestamp,
           TRY_CAST(t ->> 'price' AS DECIMAL(18,2)) AS price, TRY_CAST(t ->> 'size' AS DECIMAL(18,10)) AS size,
           t ->> 'side' AS side
    FROM positioned
)
SELECT product_id, trade_id, trade_timestamp, price, size, side, ingested_at, best_bid, best_ask
FROM typed
WHERE product_id IS NOT NULL AND price IS NOT NULL AND coalesce(size > 0, false)
QUALIFY row_number() OVER (PARTITION BY product_id, trade_id ORDER BY "timestamp", "partition", "offset", pos) = 1"""


QUARANTINE_SQL = "WITH" + _TAGGED + """
SELECT "partition", "offset", "timestamp", raw, CASE WHEN j IS NOT NULL THEN event_type END AS event_type,
       CASE WHEN raw IS NULL THEN 'null_value' WHEN j IS NULL THEN 'malformed_json' ELSE 'unknown_type' END AS reason
FROM tagged
WHERE raw IS NULL OR j IS NULL OR event_type IS NULL OR event_type NOT IN ('ticker', 'candle', 'product')"""

SAMPLE_PER_TYPE_SQL = "WITH" + _TAGGED + """
SELECT event_type, "partition", "offset", raw FROM tagged WHERE event_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_type ORDER BY "partition", "offset") = 1"""

DUPLICATE_MESSAGES_SQL = "WITH" + _TAGGED + """
SELECT raw, CAST(count(*) AS BIGINT) AS copies, min("timestamp") AS first_sent, max("timestamp") AS last_sent
FROM tagged WHERE value IS NOT NULL GROUP BY value, raw HAVING count(*) > 1"""

_LAGGED = _TAGGED + """,
lagged AS (
    SELECT *, TRY_CAST(j ->> '$.ingested_at' AS TIMESTAMP) AS ingested_at,
           (epoch_us("timestamp") - epoch_us(TRY_CAST(j ->> '$.ingested_at' AS TIMESTAMP)))
               / 1000000.0 AS lag
    FROM tagged WHERE j IS NOT NULL AND TRY_CAST(j ->> '$.ingested_at' AS TIMESTAMP) IS NOT NULL
)"""

LATE_ARRIVALS_SQL = "WITH" + _LAGGED + """
SELECT event_type, CAST(ingested_at AS DATE) AS ingest_day, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE lag > 600) AS BIGINT) AS late, CAST(max(lag) AS DOUBLE) AS max_lag_seconds
FROM lagged GROUP BY ALL"""

MESSAGES_PER_PRODUCT_HOUR_SQL = "WITH" + _TAGGED + """
SELECT j ->> '$.product_id' AS product_id, date_trunc('hour', "timestamp") AS hour,
       CAST(count(*) FILTER (WHERE event_type = 'ticker') AS BIGINT) AS tickers,
       CAST(count(*) FILTER (WHERE event_type = 'candle') AS BIGINT) AS candles,
       CAST(count(*) FILTER (WHERE event_type = 'product') AS BIGINT) AS products,
       CAST(coalesce(sum(CASE WHEN event_type = 'ticker' AND json_type(j, '$.payload.trades') = 'ARRAY'
                               THEN json_array_length(j, '$.payload.trades') END), 0) AS BIGINT) AS trades
FROM tagged WHERE event_type IN ('ticker', 'candle', 'product') GROUP BY ALL"""

SPREAD_HOURLY_SQL = "WITH" + _TAGGED + """,
quotes AS (
    SELECT j ->> '$.product_id' AS product_id,
           date_trunc('hour', TRY_CAST(j ->> '$.ingested_at' AS TIMESTAMP)) AS time_hour,
           TRY_CAST(j ->> '$.payload.best_bid' AS DOUBLE) AS bid, TRY_CAST(j ->> '$.payload.best_ask' AS DOUBLE) AS ask
    FROM tagged WHERE event_type = 'ticker'
)
SELECT product_id, time_hour, CAST(count(*) AS BIGINT) AS polls, avg(ask - bid) AS avg_spread,
       min(ask - bid) AS min_spread, max(ask - bid) AS max_spread,
       avg(CASE WHEN ask + bid <> 0 THEN (ask - bid) / ((ask + bid) / 2) END) AS avg_rel_spread
FROM quotes WHERE bid IS NOT NULL AND ask IS NOT NULL GROUP BY ALL"""

_CAPTURE = """
captured AS (
    SELECT *, TRY_CAST(split_part(file_path, '/', 3) AS INTEGER) AS "partition" FROM {_CAPTURE_FILES}
)"""

DEDUPED_CAPTURE_SQL = "WITH" + _CAPTURE + """
SELECT "partition", sequence_number, enqueued_time, file_path, file_modified, body,
       CAST(count(*) OVER (PARTITION BY "partition", sequence_number) AS BIGINT) AS copies
FROM captured
QUALIFY row_number() OVER (PARTITION BY "partition", sequence_number ORDER BY file_modified, file_path) = 1"""

CAPTURE_FILE_LATENCY_SQL = "WITH" + _CAPTURE + """,
judged AS (
    SELECT c.*, EXISTS (SELECT 1 FROM captured o
                        WHERE o."partition" IS NOT DISTINCT FROM c."partition"
                          AND o.sequence_number = c.sequence_number
                          AND o.file_path <> c.file_path AND o.file_modified < c.file_modified) AS earlier_copy
    FROM captured c
)
SELECT file_path, CAST(count(*) AS BIGINT) AS records, min(enqueued_time) AS first_enqueued,
       max(enqueued_time) AS last_enqueued, max(file_modified) AS file_modified,
       (epoch_us(max(file_modified)) - epoch_us(max(enqueued_time))) / 1000000.0 AS landing_delay_seconds,
       bool_and(earlier_copy) AS is_rewrite
FROM judged GROUP BY file_path"""

RESPONSE_BARS_SQL = """
WITH usable AS (
    SELECT product_id, fetched_at, body FROM {_RESPONSES}
    WHERE event_type = 'candle' AND status = 200
      AND CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END
),
elements AS (
    SELECT product_id, fetched_at, unnest(json_extract(body, '$.candles[*]')) AS c FROM usable
    WHERE json_type(body, '$.candles') = 'ARRAY'
),
candles AS (
    SELECT product_id, fetched_at,
           make_timestamp(CAST(TRY_CAST(c ->> 'start' AS DECIMAL(38,6)) * 1000000 AS BIGINT)) AS start,
           TRY_CAST(c ->> 'open' AS DOUBLE) AS open, TRY_CAST(c ->> 'high' AS DOUBLE) AS high,
           TRY_CAST(c ->> 'low' AS DOUBLE) AS low, TRY_CAST(c ->> 'close' AS DOUBLE) AS close,
           TRY_CAST(c ->> 'volume' AS DOUBLE) AS volume
    FROM elements
),
latest AS (
    SELECT * FROM candles
    QUALIFY row_number() OVER (PARTITION BY product_id, start ORDER BY fetched_at DESC, volume DESC NULLS LAST) = 1
),
ranked AS (
    SELECT *, date_trunc('hour', start) AS time_hour,
           row_number() OVER (PARTITION BY product_id, date_trunc('hour', start)
                              ORDER BY start ASC, fetched_at DESC, open DESC NULLS LAST) AS first_rank,
           row_number() OVER (PARTITION BY product_id, date_trunc('hour', start)
                              ORDER BY start DESC, fetched_at DESC, close DESC NULLS LAST) AS last_rank
    FROM latest
)
SELECT product_id, time_hour, max(open) FILTER (WHERE first_rank = 1) AS open_price, max(high) AS high_price,
       min(low) AS low_price, max(close) FILTER (WHERE last_rank = 1) AS close_price, sum(volume) AS volume,
       CAST(count(*) AS BIGINT) AS candles
FROM ranked GROUP BY product_id, time_hour"""


TRADES_SILVER_SQL = "WITH" + _TRADES + """
SELECT event_type, ingested_at, best_ask, best_bid, ask, bid, exchange, price, product_id, side, size, "time",
       trade_id, trade_timestamp
FROM trades"""

CANDLES_SILVER_SQL = "WITH" + _CANDLES + "\nSELECT * FROM candles"

RAW_TABLE_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType", try(decode(value)) AS raw
FROM {_BROKER}
QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1"""

DECODED_RECORDS_SQL = """
SELECT try(decode(key)) AS key, try(decode(value)) AS value, topic, "partition", "offset"
FROM {_BROKER}
QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1"""

MULTIPLEXED_FEEDS_SQL = "WITH" + _TAGGED + """,
captured AS (
    SELECT file_modified, try(decode(body)) AS raw FROM {_CAPTURE_FILES}
),
captured_tagged AS (
    SELECT file_modified, raw,
           CASE WHEN coalesce(json_valid(raw), false) THEN
               CASE WHEN json_type(raw) = 'OBJECT' AND json_type(raw, '$.event_type') = 'VARCHAR'
                    THEN raw ->> '$.event_type' END END AS event_type
    FROM captured
)
SELECT 'broker' AS source, "timestamp" AS arrived_at, raw, event_type FROM tagged
UNION ALL
SELECT 'capture', file_modified, raw, event_type FROM captured_tagged"""

LATEST_QUOTE_SQL = "WITH" + _TAGGED + """,
polls AS (
    SELECT j ->> '$.product_id' AS product_id, TRY_CAST(j ->> '$.ingested_at' AS TIMESTAMP) AS updated_at,
           TRY_CAST(j ->> '$.payload.best_bid' AS DOUBLE) AS best_bid, TRY_CAST(j ->> '$.payload.best_ask' AS DOUBLE) AS best_ask
    FROM tagged WHERE event_type = 'ticker' AND j ->> '$.product_id' IS NOT NULL
)
SELECT product_id, updated_at, best_bid, best_ask, best_ask - best_bid AS spread FROM polls
QUALIFY row_number() OVER (PARTITION BY product_id
    ORDER BY updated_at DESC NULLS LAST, best_bid DESC NULLS LAST, best_ask DESC NULLS LAST) = 1"""

STREAMED_MARKET_SUMMARY_SQL = MARKET_SUMMARY_SQL.replace(_SNAPSHOT_SELECT + ", max_bid, max_ask", """
SELECT product_id, ingested_at AS updated_at, status, price, base_currency_id, quote_currency_id, max_bid, max_ask""")

BACKFILLED_DAYS_SQL = f"SELECT * FROM ({DAILY_TRADE_SUMMARY_SQL}) WHERE trade_day BETWEEN DATE '2025-03-10' AND DATE '2025-03-12'"

def _also(fragment: str) -> str:
    """A CTE fragment without its leading tagged-records part, to follow another one."""
    return "," + fragment[len(_TAGGED) + 1:]


EXPECTATION_REPORT_SQL = "WITH" + _TRADES + _also(_CANDLES) + _also(_PRODUCTS_TYPED) + """
SELECT 'trades' AS table_name, r.rule, r.action, r.violations, n.rows FROM (
    SELECT CAST(count(*) AS BIGINT) AS rows,
           CAST(count(*) FILTER (WHERE trade_id IS NULL) AS BIGINT) AS unique_trade,
           CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS product_not_null,
           CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS price_not_null,
           CAST(count(*) FILTER (WHERE NOT coalesce(size > 0, false)) AS BIGINT) AS size_value,
           CAST(count(*) FILTER (WHERE NOT coalesce(side IN ('SELL', 'BUY'), false)) AS BIGINT) AS side_value
    FROM parsed_trades) n,
LATERAL (VALUES ('unique_trade', 'fail', n.unique_trade), ('product_not_null', 'drop', n.product_not_null),
                ('price_not_null', 'drop', n.price_not_null), ('size_value', 'drop', n.size_value),
                ('side_value', 'warn', n.side_value)) AS r(rule, action, violations)
UNION ALL
SELECT 'candles', r.rule, 'warn', r.violations, n.rows FROM (
    SELECT CAST(count(*) AS BIGINT) AS rows,
           CAST(count(*) FILTER (WHERE open IS NULL) AS BIGINT) AS open_valid,
           CAST(count(*) FILTER (WHERE close IS NULL) AS BIGINT) AS close_valid,
           CAST(count(*) FILTER (WHERE high IS NULL) AS BIGINT) AS high_valid,
           CAST(count(*) FILTER (WHERE low IS NULL) AS BIGINT) AS low_valid
    FROM candles) n,
LATERAL (VALUES ('open_valid', n.open_valid), ('close_valid', n.close_valid), ('high_valid', n.high_valid),
                ('low_valid', n.low_valid)) AS r(rule, violations)
UNION ALL
SELECT 'products', r.rule, r.action, r.violations, n.rows FROM (
    SELECT CAST(count(*) AS BIGINT) AS rows,
           CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS product_id_not_null,
           CAST(count(*) FILTER (WHERE NOT coalesce(price > 0, false)) AS BIGINT) AS price_positive
    FROM typed_products) n,
LATERAL (VALUES ('product_id not null', 'warn', n.product_id_not_null),
                ('price_greater_than_zero', 'fail', n.price_positive)) AS r(rule, action, violations)"""

CANDLE_TRADE_RECONCILIATION_SQL = "WITH" + _DEDUPED_TRADES + _also(_DEDUPED_CANDLES) + """,
candle_hours AS (
    SELECT product_id, date_trunc('hour', start) AS time_hour, sum(volume) AS candle_volume
    FROM deduped_candles GROUP BY ALL
),
trade_hours AS (
    SELECT product_id, date_trunc('hour', trade_timestamp) AS time_hour, CAST(sum(size) AS DOUBLE) AS trade_volume,
           CAST(count(*) AS BIGINT) AS trades
    FROM deduped WHERE trade_timestamp IS NOT NULL GROUP BY ALL
)
SELECT coalesce(c.product_id, t.product_id) AS product_id, coalesce(c.time_hour, t.time_hour) AS time_hour,
       candle_volume, trade_volume, trade_volume / NULLIF(candle_volume, 0) AS coverage,
       CAST(coalesce(trades, 0) AS BIGINT) AS trades
FROM candle_hours c FULL OUTER JOIN trade_hours t ON c.product_id = t.product_id AND c.time_hour = t.time_hour"""


LANDED_CAPTURE_SQL = """
SELECT file_path, file_modified, TRY_CAST(split_part(file_path, '/', 3) AS INTEGER) AS "partition",
       sequence_number, enqueued_time, body, try(decode(body)) AS raw
FROM {_CAPTURE_FILES}"""

LANDED_RESPONSES_SQL = """
SELECT event_type, product_id, fetched_at, status, body, CAST(fetched_at AS DATE) AS fetch_day
FROM {_RESPONSES}"""


def _trades_from(bodies: str, ingested: str) -> str:
    """Typed, checked trades of ticker envelopes given as a ``bodies`` CTE (columns doc, ingested_at)."""
    return f"""
{bodies},
tickers AS (
    SELECT 'ticker' AS event_type, {ingested} AS ingested_at,
           TRY_CAST(doc ->> '$.best_ask' AS DOUBLE) AS best_ask, TRY_CAST(doc ->> '$.best_bid' AS DOUBLE) AS best_bid,
           CASE WHEN json_type(doc, '$.trades') = 'ARRAY' THEN json_extract(doc, '$.trades[*]') END AS trade_list
    FROM bodies
),
trades AS (
    SELECT event_type, ingested_at, best_ask, best_bid, t ->> 'ask' AS ask, t ->> 'bid' AS bid,
           t ->> 'exchange' AS exchange, TRY_CAST(t ->> 'price' AS DECIMAL(18,2)) AS price,
           t ->> 'product_id' AS product_id, t ->> 'side' AS side, TRY_CAST(t ->> 'size' AS DECIMAL(18,10)) AS size,
           t ->> 'time' AS "time", t ->> 'trade_id' AS trade_id, TRY_CAST(t ->> 'time' AS TIMESTAMP) AS trade_timestamp
    FROM tickers, unnest(trade_list) AS u(t)
)"""


CAPTURED_TRADES_SQL = "WITH" + _trades_from("""
captured AS (SELECT try(decode(body)) AS raw FROM {_CAPTURE_FILES}),
envelopes AS (
    SELECT CASE WHEN coalesce(json_valid(raw), false) THEN
               CASE WHEN json_type(raw) = 'OBJECT' THEN CAST(raw AS JSON) END END AS j
    FROM captured
),
bodies AS (
    SELECT j -> '$.payload' AS doc, j ->> '$.ingested_at' AS ingested_text FROM envelopes
    WHERE json_type(j, '$.event_type') = 'VARCHAR' AND j ->> '$.event_type' = 'ticker'
)""", "TRY_CAST(ingested_text AS TIMESTAMP)") + """
SELECT * FROM trades WHERE product_id IS NOT NULL AND price IS NOT NULL AND coalesce(size > 0, false)"""

RESPONSE_TRADE_SUMMARY_SQL = "WITH" + _trades_from("""
bodies AS (
    SELECT CAST(body AS JSON) AS doc, fetched_at FROM (
        SELECT * FROM {_RESPONSES} WHERE event_type = 'ticker' AND status = 200
          AND CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END)
)""", "CAST(fetched_at AS TIMESTAMP)") + """,
kept AS (SELECT * FROM trades WHERE product_id IS NOT NULL AND price IS NOT NULL AND coalesce(size > 0, false))
""" + _summary("kept", "CAST(trade_timestamp AS DATE) AS trade_day", "product_id")

PUBLISHED_PER_TYPE_SQL = """
WITH usable AS (
    SELECT event_type, body FROM {_RESPONSES}
    WHERE status = 200 AND CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END
)
SELECT event_type, CAST(sum(CASE WHEN event_type <> 'candle' THEN 1
                                 WHEN json_type(body, '$.candles') = 'ARRAY' THEN json_array_length(body, '$.candles')
                                 ELSE 0 END) AS BIGINT) AS events_sent
FROM usable GROUP BY event_type
HAVING sum(CASE WHEN event_type <> 'candle' THEN 1
                WHEN json_type(body, '$.candles') = 'ARRAY' THEN json_array_length(body, '$.candles') ELSE 0 END) > 0"""


def _count(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"


RESTARTED_TABLE_COUNTS_SQL = "\nUNION ALL\n".join([
    _count("raw", RAW_TABLE_SQL), _count("trades", TRADES_SILVER_SQL), _count("candles", CANDLES_SILVER_SQL),
    _count("products", PRODUCTS_SILVER_SQL)])

MEDALLION_TABLE_COUNTS_SQL = "\nUNION ALL\n".join([
    RESTARTED_TABLE_COUNTS_SQL, _count("trade_summary", DAILY_TRADE_SUMMARY_SQL),
    _count("ohlc_hourly", HOURLY_OHLC_SQL), _count("market_summary", MARKET_SUMMARY_SQL),
    _count("dim_time", TIME_DIMENSION_SQL)])



def _transitive_rates(levels: int = 10) -> str:
    """Shortest chains between currencies, one unrolled breadth-first level per CTE."""
    parts = ["""
edges AS (
    SELECT src, dst, arg_min(rate, product_id) AS rate FROM (
        SELECT base AS src, quote AS dst, price AS rate, product_id FROM latest_prices WHERE base <> quote
        UNION ALL
        SELECT quote, base, 1.0 / price, product_id FROM latest_prices WHERE base <> quote)
    GROUP BY src, dst
),
level1 AS (SELECT src AS f, dst AS t, [src, dst] AS path, rate FROM edges WHERE src <> dst),
reached1 AS (SELECT f, t FROM level1)"""]
    for k in range(2, levels + 1):
        parts.append(f"""
level{k} AS (
    SELECT f, t, arg_min(path, path) AS path, arg_min(rate, path) AS rate FROM (
        SELECT l.f, e.dst AS t, list_append(l.path, e.dst) AS path, l.rate * e.rate AS rate
        FROM level{k - 1} l JOIN edges e ON l.t = e.src WHERE e.dst <> l.f) c
    WHERE NOT EXISTS (SELECT 1 FROM reached{k - 1} r WHERE r.f = c.f AND r.t = c.t)
    GROUP BY f, t
),
reached{k} AS (SELECT f, t FROM reached{k - 1} UNION ALL SELECT f, t FROM level{k})""")
    union = "\nUNION ALL\n".join(
        f"SELECT f, t, {k} AS hops, path, rate FROM level{k}" for k in range(1, levels + 1))
    return ",".join(parts) + f""",
chains AS ({union})"""


TRANSITIVE_RATES_SQL = "WITH" + _PRODUCTS_TYPED + _LATEST_PRICES + "," + _transitive_rates() + """
SELECT f AS from_currency, t AS to_currency, CAST(hops AS INTEGER) AS hops, path, rate FROM chains"""

NOTIONAL_USD_SQL = "WITH" + _PRODUCTS_TYPED + _LATEST_PRICES + "," + _transitive_rates() + _also(_TRADES) + """,
summary AS (""" + _summary("trades", "CAST(trade_timestamp AS DATE) AS trade_day", "product_id") + """
)
SELECT s.product_id, s.trade_day, n.quote_currency_id,
       CAST(coalesce(buy_trade_value, 0) + coalesce(sell_trade_value, 0) AS DOUBLE) AS notional,
       CASE WHEN n.quote_currency_id = 'USD'
            THEN CAST(coalesce(buy_trade_value, 0) + coalesce(sell_trade_value, 0) AS DOUBLE)
            ELSE CAST(coalesce(buy_trade_value, 0) + coalesce(sell_trade_value, 0) AS DOUBLE) * c.rate END
           AS notional_target
FROM summary s JOIN newest_products n ON s.product_id = n.product_id
LEFT JOIN chains c ON c.f = n.quote_currency_id AND c.t = 'USD'"""

TRADE_FACTS_SQL = "WITH" + _DEDUPED_TRADES + _also(_PRODUCTS_TYPED) + """,
snapshots AS (
    SELECT product_id, ingested_at, base_currency_id, quote_currency_id, status FROM typed_products
    WHERE product_id IS NOT NULL AND ingested_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, ingested_at ORDER BY price DESC NULLS LAST,
        status DESC NULLS LAST, quote_currency_id DESC NULLS LAST, base_currency_id DESC NULLS LAST) = 1
),
quotes AS (
    SELECT j ->> '$.product_id' AS product_id, TRY_CAST(j ->> '$.ingested_at' AS TIMESTAMP) AS ingested_at,
           TRY_CAST(j ->> '$.payload.best_bid' AS DOUBLE) AS best_bid, TRY_CAST(j ->> '$.payload.best_ask' AS DOUBLE) AS best_ask
    FROM tagged WHERE event_type = 'ticker'
),
last_quotes AS (
    SELECT * FROM quotes WHERE product_id IS NOT NULL AND ingested_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, ingested_at ORDER BY best_bid DESC NULLS LAST, best_ask DESC NULLS LAST) = 1
)
SELECT t.product_id, t.trade_id, t.trade_timestamp, t.side, t.price, t.size, CAST(t.price AS DECIMAL(20,2)) * t.size AS notional,
       s.ingested_at AS snapshot_at, s.base_currency_id, s.quote_currency_id, s.status,
       q.ingested_at AS quote_at, q.best_bid, q.best_ask
FROM deduped t
ASOF LEFT JOIN snapshots s ON t.product_id = s.product_id AND t.trade_timestamp >= s.ingested_at
ASOF LEFT JOIN last_quotes q ON t.product_id = q.product_id AND t.trade_timestamp >= q.ingested_at"""

SCHEMA_VARIANTS_SQL = "WITH" + _TAGGED + """,
layouts AS (
    SELECT event_type, TRY_CAST(j ->> '$.ingested_at' AS TIMESTAMP) AS seen,
           CASE WHEN json_type(j, '$.payload') = 'OBJECT'
                THEN list_sort(list_distinct(json_keys(j, '$.payload'))) END AS fields
    FROM tagged WHERE event_type IN ('ticker', 'candle', 'product')
),
variants AS (SELECT event_type, fields, count(*) AS messages, min(seen) AS first_seen, max(seen) AS last_seen FROM layouts GROUP BY ALL),
known AS (SELECT event_type, list_sort(list_distinct(flatten(list(fields)))) AS names FROM variants WHERE fields IS NOT NULL GROUP BY event_type)
SELECT v.event_type, fields, CASE WHEN fields IS NOT NULL THEN list_filter(names, lambda x: NOT list_contains(fields, x)) END AS lacks,
       messages, first_seen, last_seen
FROM variants v LEFT JOIN known k ON v.event_type = k.event_type"""

READ_POSITIONS_SQL = """
SELECT topic, "partition", count(DISTINCT "offset") AS records, max("offset") + 1 AS next_offset, max("timestamp") AS latest_at
FROM {_BROKER} GROUP BY topic, "partition\""""

def _with_sources(sql: str) -> str:
    """Reads the raw tables through the subqueries that give naive UTC timestamps."""
    return (sql.replace("{_BROKER}", _BROKER).replace("{_CAPTURE_FILES}", _CAPTURE_FILES)
            .replace("{_RESPONSES}", _RESPONSES))


for _name in [name for name in list(globals()) if name.endswith("_SQL")]:
    globals()[_name] = _with_sources(globals()[_name])

QUERIES = {
    "build_gold_trade_summary": DAILY_TRADE_SUMMARY_SQL,
    "trade_summary_dedup": DEDUPED_DAILY_TRADE_SUMMARY_SQL,
    "vwap_daily": DAILY_VWAP_SQL,
    "vwap_hourly": HOURLY_VWAP_SQL,
    "trading_metrics_15m": FIFTEEN_MINUTE_METRICS_SQL,
    "quote_maxima": QUOTE_MAXIMA_SQL,
    "build_gold_dim_time": TIME_DIMENSION_SQL,
    "time_dimension_weekday": TIME_DIMENSION_WEEKDAY_SQL,
    "build_gold_ohlc_hourly": HOURLY_OHLC_SQL,
    "ohlc_hourly_reference_close": HOURLY_OHLC_OPEN_AS_CLOSE_SQL,
    "ohlc_hourly_dedup": HOURLY_OHLC_DEDUPED_SQL,
    "candle_minute_gaps": CANDLE_MINUTE_GAPS_SQL,
    "tag_event_type": TAGGED_ROUTES_SQL,
    "route_counts_hourly": ROUTE_COUNTS_SQL,
    "offset_gaps": OFFSET_GAPS_SQL,
    "api_error_summary": API_ERROR_SUMMARY_SQL,
    "build_products_silver": PRODUCTS_SILVER_SQL,
    "latest_product_snapshot": LATEST_PRODUCT_SNAPSHOT_SQL,
    "build_gold_market_summary": MARKET_SUMMARY_SQL,
    "product_first_seen": PRODUCT_FIRST_SEEN_SQL,
    "cross_rates": CROSS_RATES_SQL,
    "market_summary_daily": MARKET_SUMMARY_DAILY_SQL,
    "product_status_history": PRODUCT_STATUS_HISTORY_SQL,
    "ohlc_from_trades_hourly": TRADE_BARS_SQL,
    "buy_sell_imbalance_hourly": BUY_SELL_IMBALANCE_SQL,
    "top_products_daily": TOP_PRODUCTS_DAILY_SQL,
    "trade_id_gaps": TRADE_ID_GAPS_SQL,
    "ohlc_daily": DAILY_OHLC_SQL,
    "hourly_returns": HOURLY_RETURNS_SQL,
    "trade_price_outliers": PRICE_OUTLIERS_SQL,
    "stream_dedup_trades": FIRST_ARRIVAL_TRADES_SQL,
    "quarantine_unrouted": QUARANTINE_SQL,
    "sample_per_type": SAMPLE_PER_TYPE_SQL,
    "duplicate_messages": DUPLICATE_MESSAGES_SQL,
    "late_arrivals_daily": LATE_ARRIVALS_SQL,
    "messages_per_product_hour": MESSAGES_PER_PRODUCT_HOUR_SQL,
    "spread_hourly": SPREAD_HOURLY_SQL,
    "dedupe_capture_records": DEDUPED_CAPTURE_SQL,
    "capture_file_latency": CAPTURE_FILE_LATENCY_SQL,
    "responses_ohlc_hourly": RESPONSE_BARS_SQL,
    "expectation_report": EXPECTATION_REPORT_SQL,
    "candle_trade_reconciliation": CANDLE_TRADE_RECONCILIATION_SQL,
    "build_trades_silver": TRADES_SILVER_SQL,
    "build_candles_silver": CANDLES_SILVER_SQL,
    "land_bronze": RAW_TABLE_SQL,
    "decode_records": DECODED_RECORDS_SQL,
    "multiplex_feeds": MULTIPLEXED_FEEDS_SQL,
    "stream_latest_quote": LATEST_QUOTE_SQL,
    "stream_market_summary": STREAMED_MARKET_SUMMARY_SQL,
    "stream_trade_summary": DAILY_TRADE_SUMMARY_SQL,
    "stream_ohlc_hourly": HOURLY_OHLC_SQL,
    "refresh_gold_incremental": DAILY_TRADE_SUMMARY_SQL,
    "backfill_gold_dates": BACKFILLED_DAYS_SQL,
    "land_capture_files": LANDED_CAPTURE_SQL,
    "land_responses_as_capture": LANDED_RESPONSES_SQL,
    "build_trades_silver_from_capture": CAPTURED_TRADES_SQL,
    "responses_to_gold": RESPONSE_TRADE_SUMMARY_SQL,
    "publish_events": PUBLISHED_PER_TYPE_SQL,
    "restart_streams_after_stop": RESTARTED_TABLE_COUNTS_SQL,
    "run_medallion": MEDALLION_TABLE_COUNTS_SQL,
    "cross_rates_transitive": TRANSITIVE_RATES_SQL,
    "notional_usd_daily": NOTIONAL_USD_SQL,
    "land_live_topic": READ_POSITIONS_SQL,
    "build_fact_trades": TRADE_FACTS_SQL,
    "register_schema_variants": SCHEMA_VARIANTS_SQL,
}
