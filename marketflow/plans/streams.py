"""Streaming jobs: each runs its streams to the end of the input and returns its table.

Every job works in a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``): the exported topic, the tables and one checkpoint per
query live there, so a lost executor or a restarted query resumes from storage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.time import use_utc
from marketflow.operators import trades as T
from marketflow.operators.responses import responses_to_events
from marketflow.plans.silver import api_responses, broker_path, capture_rows, silver_trades
from marketflow.sources.broker import read_broker_records, topic_stream
from marketflow.sources.replay import export_in_order, replay_stream
from marketflow.sources.tables import new_workspace
from marketflow.streaming import gold as G
from marketflow.streaming import incremental as I
from marketflow.streaming.medallion import (
    GOLD_TABLES, LANES, SILVER_TABLES, Layout, export_topic, land_and_split, land_topic, raw_stream, read_raw,
    read_silver, refresh_gold, run_medallion_layers, silver_rows, start_landing, start_raw_stream, start_silver_stream,
    table_counts, write_topic,
)
from marketflow.streaming.runner import few_states, finish, remember_progress, rule_counts, write_stream
from marketflow.operators.monitoring import capture_partition, read_positions
from marketflow.functions.json import decode_utf8, event_type_of, parse_json


#: Raw files per micro-batch of streams whose result depends on the order of arrival. Each holds one landed batch at most.
FILES_PER_BATCH = 1


def _layout(spark: SparkSession, data_dir: str, job: str, lanes: int = LANES) -> Layout:
    use_utc(spark)
    layout = Layout(new_workspace(spark, job), lanes)
    folder = layout.topic if lanes == 1 else f"{layout.topic}/slice=0"
    export_topic(read_broker_records(spark, broker_path(data_dir)), folder, lanes=lanes)
    return layout


# --- raw and silver --------------------------------------------------------------------

def land_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands the topic as the append-only raw table (≤ 4,500 records per micro-batch)."""
    layout = _layout(spark, data_dir, "land-bronze")
    land_topic(spark, layout)
    return read_raw(spark, layout)


def _silver_job(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Lands the topic, runs one silver stream and stores its per-batch rule counts.

    The counts go to ``_metrics/<table>`` beside the table (JSON, one row per batch
    and rule); the returned DataFrame is the silver table itself.
    """
    layout = _layout(spark, data_dir, f"silver-{table}")
    land_topic(spark, layout)
    run = finish(start_silver_stream(spark, layout, table), spark)
    rule_counts(spark, run, table).write.mode("overwrite").json(f"{layout.root}/_metrics/{table}")
    return read_silver(spark, layout, table)


def build_trades_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trades from ticker messages of the raw table, with the five trade rules, as a stream."""
    return _silver_job(spark, data_dir, "trades")


def build_candles_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed one-minute candles from the raw table with their four warning rules, as a stream."""
    return _silver_job(spark, data_dir, "candles")


def build_products_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed product snapshots (25 of 50 fields) from the raw table with their rules, as a stream."""
    return _silver_job(spark, data_dir, "products")


def run_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, three silver and four gold tables in dependency order; their row counts."""
    layout = _layout(spark, data_dir, "medallion")
    paths = run_medallion_layers(spark, layout)
    stored = {name: paths[name] for name in ("trades", "candles", "products", *GOLD_TABLES)}
    return table_counts(spark, {"raw": read_raw(spark, layout), **stored})


def restart_streams_after_stop(spark: SparkSession, data_dir: str, stop_after_batches: int = 1,
                               raw_files_per_batch: int = 4) -> DataFrame:
    """Stops the raw and silver streams part-way, restarts them from their checkpoints.

    Each stream first runs on a processing-time trigger and is stopped as soon as it, or
    another lane of the landing, has reported ``stop_after_batches`` progress updates — possibly in the middle of
    the next batch; the silver streams read the raw table ``raw_files_per_batch``
    files of each lane at a time so that they have several batches to interrupt.  The
    restart, from the same checkpoint, drains the rest at once.  The final tables equal those of an
    uninterrupted run.  A silver stream that fails is raised after the others ended.
    """
    layout = _layout(spark, data_dir, "restart")
    _stop_part_way(start_landing(spark, layout, continuous=True), stop_after_batches)
    land_topic(spark, layout)
    failures = []
    for table in SILVER_TABLES:
        try:
            few = raw_stream(spark, layout, raw_files_per_batch)
            _stop_part_way([start_silver_stream(spark, layout, table, few, continuous=True)], stop_after_batches)
            finish(start_silver_stream(spark, layout, table))
        except Exception as error:
            failures.append(error)
    if failures:
        raise failures[0]
    return table_counts(spark, {"raw": read_raw(spark, layout), **{t: layout.silver(t) for t in SILVER_TABLES}})


def _stop_part_way(queries: list, batches: int) -> None:
    """Stops all the queries once one of them has done so many batches; a lane may have nothing to read."""
    import time
    deadline = time.time() + 120
    while (all(query.isActive for query in queries) and all(len(query.recentProgress) < batches for query in queries)
           and time.time() < deadline):
        time.sleep(0.01)
    for query in queries:
        query.stop()


# --- captured files and responses ------------------------------------------------------

CAPTURE_SCHEMA = ("file_path string, file_modified timestamp, sequence_number bigint, offset string, "
                  "enqueued_time timestamp, body binary")


#: Rows of a replay file of captured records or responses, about.
ROWS_PER_FILE = 50_000


def export_capture_files(captured: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE) -> str:
    """Writes captured files in the order they landed, many small ones to one replay file and none split."""
    tasks = max(captured.sparkSession.sparkContext.defaultParallelism, captured.count() // rows_per_file)
    return export_in_order(captured, folder, ["file_modified", "file_path"], 0, tasks=tasks, within=("sequence_number",))


def land_capture_stream(captured_stream: DataFrame) -> DataFrame:
    """Captured records with file path, landing time, hub partition and body as text."""
    return captured_stream.select(
        "file_path", "file_modified", capture_partition(F.col("file_path")).alias("partition"),
        "sequence_number", "enqueued_time", "body", decode_utf8(F.col("body")).alias("raw"))


def _land_capture(spark: SparkSession, data_dir: str, job: str) -> tuple[Layout, str]:
    use_utc(spark)
    layout = Layout(new_workspace(spark, job))
    export_capture_files(capture_rows(spark, data_dir), f"{layout.root}/capture")
    source = replay_stream(spark, f"{layout.root}/capture", CAPTURE_SCHEMA, files_per_batch=50)
    landed = f"{layout.root}/capture_raw"
    finish(write_stream(land_capture_stream(source), landed, layout.checkpoint("capture_raw"), "capture_raw"))
    return layout, landed


def land_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingests captured files incrementally, oldest landing first, each file once."""
    _, landed = _land_capture(spark, data_dir, "land-capture")
    return spark.read.parquet(landed)


def build_trades_silver_from_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trades table fed from captured files, with the same parsing, rules and stored rule counts."""
    remember_progress(spark)
    layout, landed = _land_capture(spark, data_dir, "capture-trades")
    source = spark.readStream.schema(spark.read.parquet(landed).schema).parquet(landed)
    out = layout.silver("trades")
    run = finish(write_stream(silver_rows(source, "trades"), out, layout.checkpoint("capture_trades"), "capture_trades"), spark)
    rule_counts(spark, run, "trades").write.json(f"{layout.root}/_metrics/trades")
    return spark.read.parquet(out)


def land_responses_as_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends captured responses in fetch order to a raw table partitioned by fetch day."""
    use_utc(spark)
    root = new_workspace(spark, "responses-raw")
    responses = api_responses(spark, data_dir)
    export_in_order(responses, f"{root}/responses", ["fetched_at"], ROWS_PER_FILE)
    source = replay_stream(spark, f"{root}/responses", "event_type string, product_id string, "
                           "fetched_at timestamp, status int, body string", files_per_batch=None)
    landed = f"{root}/responses_raw"
    finish(write_stream(source.withColumn("fetch_day", F.to_date("fetched_at")), landed,
                        f"{root}/_checkpoints/responses_raw", "responses_raw", partition_by=["fetch_day"]))
    return spark.read.parquet(landed)


def publish_events(spark: SparkSession, data_dir: str, topic: str = "mkt-multiplex",
                   partitions: int = 4) -> DataFrame:
    """Publishes response envelopes as broker-layout records in a folder; counts per type."""
    use_utc(spark)
    folder = f"{new_workspace(spark, 'publish')}/topic"
    publish_to_folder(responses_to_events(api_responses(spark, data_dir)), folder, topic, partitions)
    return sent_per_type(spark.read.parquet(folder))


def publish_to_folder(events: DataFrame, folder: str, topic: str, partitions: int = 4, lanes: int = 1) -> str:
    """Writes envelopes as broker records: unique (partition, offset), write time as timestamp.

    The broker partition is a hash of the product id (one product keeps its order);
    the offset is a unique, increasing id, so no ordering shuffle is needed.
    """
    records = events.select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.hash(F.coalesce("product_id", F.lit(""))), F.lit(partitions)).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    return write_topic(records, folder, lanes=lanes)


def sent_per_type(records: DataFrame) -> DataFrame:
    return (records.select(event_type_of(parse_json(decode_utf8(F.col("value")))).alias("event_type"))
            .groupBy("event_type").agg(F.count(F.lit(1)).alias("events_sent")))


def responses_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses → envelopes → broker records → raw → silver → gold; the trade summary."""
    use_utc(spark)
    layout = Layout(new_workspace(spark, "responses-gold"), LANES)
    events = responses_to_events(api_responses(spark, data_dir))
    publish_to_folder(events, f"{layout.topic}/slice=0", "mkt-multiplex", lanes=layout.lanes)
    _, failures = land_and_split(spark, layout, strict=False)
    if "trades" in failures:
        raise failures["trades"]
    gold = refresh_gold(spark, layout, skip=set(failures))
    return spark.read.parquet(gold["trade_summary"]).select("product_id", "trade_day", *T.SUMMARY_COLUMNS)


# --- continuously maintained gold ------------------------------------------------------

def _gold_stream(spark: SparkSession, data_dir: str, job: str, build) -> DataFrame:
    layout = _layout(spark, data_dir, job)
    land_topic(spark, layout)
    out = f"{layout.root}/result"
    finish(G.start_complete(build(raw_stream(spark, layout)), out, layout.checkpoint(job), job))
    return spark.read.parquet(out)


def stream_trade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily buy and sell summary maintained continuously as ticker messages stream in."""
    return _gold_stream(spark, data_dir, "stream-trade-summary", G.trade_summary_stream)


def stream_ohlc_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars maintained continuously; late and re-polled candles correct their hour."""
    return _gold_stream(spark, data_dir, "stream-ohlc", G.ohlc_hourly_stream)


def stream_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest snapshot and all-time quote maxima per product, kept current as the stream arrives."""
    return _gold_stream(spark, data_dir, "stream-market-summary", G.market_summary_stream)


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest best bid and ask per product from every ticker poll, kept current as the stream arrives."""
    return _gold_stream(spark, data_dir, "stream-latest-quote", G.latest_quote_stream)


def stream_dedup_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade once, at its first arrival, from the stream of raw records."""
    layout = _layout(spark, data_dir, "stream-dedup")
    land_topic(spark, layout)
    staging, out = f"{layout.root}/trade_batch_firsts", f"{layout.root}/dedup_trades"
    finish(G.start_batch_firsts(raw_stream(spark, layout), staging, layout.checkpoint("batch_firsts")))
    finish(G.start_dedup_trades(spark, staging, out, layout.checkpoint("dedup")))
    return spark.read.parquet(out)


def stream_windowed_metrics_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute trade metrics emitted once per window; trades that arrive after the watermark are left out."""
    layout = _layout(spark, data_dir, "stream-windowed", lanes=1)  # what comes too late depends on the order of arrival
    finish(start_raw_stream(spark, layout))
    out = f"{layout.root}/windowed"
    with few_states(spark, 4):
        query = write_stream(G.windowed_metrics_stream(raw_stream(spark, layout, FILES_PER_BATCH)), out,
                             layout.checkpoint("windowed"), "windowed")
    finish(query)
    return spark.read.parquet(out)


# --- incremental refresh and backfill --------------------------------------------------

def _growing_topic(spark: SparkSession, data_dir: str, layout: Layout, portions: int) -> Iterator[int]:
    """Exports the topic in slices of arrival time; yields the number of each one once it is readable."""
    records = read_broker_records(spark, broker_path(data_dir))
    arrival = F.unix_micros("timestamp")
    cuts = records.agg(F.percentile_approx(arrival, [i / portions for i in range(1, portions)], 1000)).first()[0] or []
    portion = sum((F.when(arrival >= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    for i in range(portions):
        export_topic(records.where(portion == i), f"{layout.topic}/slice={i}", lanes=layout.lanes)
        yield i


def refresh_gold_incremental(spark: SparkSession, data_dir: str, increments: int = 3) -> DataFrame:
    """Feeds the topic in ``increments`` slices of arrival time; gold follows each slice.

    After each slice the raw stream lands the new records, and each silver stream stores
    what its new rows add to gold.  Returns the trade summary.
    """
    use_utc(spark)
    layout = Layout(new_workspace(spark, "incremental"), LANES)
    for _ in _growing_topic(spark, data_dir, layout, increments):
        land_topic(spark, layout)
        for table in SILVER_TABLES:
            finish(I.start_incremental_silver(spark, layout, table))
    return I.gold_table(spark, layout, "trade_summary")


def land_live_topic(spark: SparkSession, data_dir: str, portions: int = 3) -> DataFrame:
    """Lands a topic while it grows; how far each partition has been read.

    The records come from the live topic that the session's settings name
    (:func:`marketflow.sources.broker.topic_stream`).  Without one, the exported topic becomes
    readable in ``portions``, each after the one before has landed.  A record that comes again
    later lands once.
    """
    use_utc(spark)
    layout = Layout(new_workspace(spark, "live-topic"), LANES)
    live = topic_stream(spark, None)
    if live is not None:
        layout = Layout(layout.root)
        finish(start_raw_stream(spark, layout, live, dedupe=True))
        return read_positions(read_raw(spark, layout))
    for _ in _growing_topic(spark, data_dir, layout, portions):
        land_topic(spark, layout, dedupe=True)
    return read_positions(read_raw(spark, layout))


def backfill_gold_dates(spark: SparkSession, data_dir: str, first_day: dt.date = dt.date(2025, 3, 10),
                        last_day: dt.date = dt.date(2025, 3, 12)) -> DataFrame:
    """Builds the daily summary, then recomputes and replaces only ``first_day``..``last_day``."""
    use_utc(spark)
    root = new_workspace(spark, "backfill")
    summary_path = f"{root}/gold/trade_summary"
    trades = silver_trades(spark, data_dir)
    T.trade_summary(trades).write.partitionBy("trade_day").parquet(summary_path)
    result = I.backfill_trade_summary(spark, summary_path, trades, first_day, last_day)
    return result.select("product_id", "trade_day", *T.SUMMARY_COLUMNS)
