"""The raw → typed → gold pipeline as streams over files.

Layout of one pipeline folder::

    topic/            replayable export of the broker topic (or a live topic instead)
    raw/              append-only raw table, one row per (partition, offset); in lanes, one folder and stream each
    silver/trades     append-only typed tables, one stream and checkpoint each
    silver/candles
    silver/products
    gold/<name>       batch tables replaced on refresh
    _checkpoints/<query>
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.time import use_utc
from marketflow.operators import candles as C
from marketflow.operators import products as P
from marketflow.operators import trades as T
from marketflow.operators.envelope import tag_events
from marketflow.operators.parse import parse_candles, parse_products, parse_trades
from marketflow.operators.quality import RULES_BY_TABLE, enforce
from marketflow.operators.time_dim import time_dimension
from marketflow.sources.broker import BROKER_SCHEMA, MAX_RECORDS_PER_BATCH, RECORD_KEY, with_raw
from marketflow.sources.replay import export_in_order, replay_stream
from marketflow.sources.tables import table_exists
from marketflow.streaming.runner import (
    PROGRESS_SETTING, StreamRun, few_states, finish, finish_all, remember_progress, session_settings, write_stream,
)

RAW_SCHEMA = BROKER_SCHEMA + ", raw string"
SILVER_TABLES = ("trades", "candles", "products")
GOLD_TABLES = ("trade_summary", "ohlc_hourly", "market_summary", "dim_time")


#: Landing streams that run side by side over an exported topic.
LANES = 8


@dataclass(frozen=True)
class Layout:
    """Folders of one pipeline.

    A landing stream takes a few thousand records per micro-batch, so one alone falls behind a
    large topic.  With several ``lanes``, each record belongs to one by its (partition, offset),
    and each lane has its own stream, checkpoint and part of the raw table.
    """
    root: str
    lanes: int = 1

    @property
    def topic(self) -> str:
        return f"{self.root}/topic"

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def raw_parts(self) -> list[str]:
        return [self.raw] if self.lanes == 1 else [f"{self.raw}/lane={lane}" for lane in range(self.lanes)]

    def silver(self, table: str) -> str:
        return f"{self.root}/silver/{table}"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/_checkpoints/{query}"


def export_topic(records: DataFrame, folder: str, records_per_file: int = MAX_RECORDS_PER_BATCH, lanes: int = 1) -> str:
    """Writes broker records as a replayable topic in arrival order, one row per record.

    Copies of a record are identical rows, so they share (timestamp, partition,
    offset); collapsing them on that key reuses the export's own range partitioning
    and costs no extra exchange.  Like a live topic, the export then never repeats
    a (partition, offset), and the landing stream needs no de-duplication state.
    """
    columns = [c.split()[0] for c in BROKER_SCHEMA.split(", ")]
    return write_topic(records.select(*columns).dropDuplicates(ARRIVAL), folder, records_per_file, lanes)


ARRIVAL = ["timestamp", "partition", "offset"]


def write_topic(records: DataFrame, folder: str, records_per_file: int = MAX_RECORDS_PER_BATCH, lanes: int = 1) -> str:
    """Writes distinct broker records in arrival order; with several ``lanes``, in a folder for each."""
    if lanes == 1:
        return export_in_order(records, folder, ARRIVAL, records_per_file)
    lane = F.pmod(F.xxhash64(*RECORD_KEY), F.lit(lanes)).cast("int")
    return export_in_order(records.withColumn("lane", lane), folder, ["lane", *ARRIVAL], records_per_file, partition_by=["lane"])


def topic_lanes(spark: SparkSession, layout: Layout) -> list[DataFrame]:
    """The topic's slices so far (``topic/slice=N``, written in lanes) as one stream for each lane."""
    return [replay_stream(spark, f"{layout.topic}/slice=*/lane={lane}", BROKER_SCHEMA + ", slice int, lane int",
                          base=layout.topic).drop("slice", "lane") for lane in range(layout.lanes)]


def land_raw(records: DataFrame, dedupe: bool = False) -> DataFrame:
    """Every record with its metadata and its value as text.

    Live topics and exports written by :func:`export_topic` hold each (partition,
    offset) once.  ``dedupe=True`` guards a source that may repeat records; on a
    stream its state then holds one key per record.
    """
    return with_raw(records.dropDuplicates(list(RECORD_KEY)) if dedupe else records)


def start_raw_stream(spark: SparkSession, layout: Layout, source: DataFrame | None = None,
                     dedupe: bool = False, continuous: bool = False, lane: int = 0):
    """Starts the landing stream of one lane from the exported topic (or ``source``) into ``raw/``."""
    use_utc(spark)
    if layout.lanes == 1:
        remember_progress(spark)
    records = source if source is not None else replay_stream(spark, layout.topic, BROKER_SCHEMA)
    name = "raw" if layout.lanes == 1 else f"raw_{lane}"
    return write_stream(land_raw(records, dedupe), layout.raw_parts[lane], layout.checkpoint(name), name,
                        continuous=continuous)


def start_landing(spark: SparkSession, layout: Layout, dedupe: bool = False, continuous: bool = False) -> list:
    """Starts the landing streams of all lanes."""
    if layout.lanes == 1:
        return [start_raw_stream(spark, layout, dedupe=dedupe, continuous=continuous)]
    with session_settings(spark, {PROGRESS_SETTING: "10"}):  # nobody needs the metrics of thousands of batches
        return [start_raw_stream(spark, layout, source, dedupe, continuous, lane)
                for lane, source in enumerate(topic_lanes(spark, layout))]


def land_topic(spark: SparkSession, layout: Layout, dedupe: bool = False) -> StreamRun:
    """Lands all that the exported topic holds, in all lanes at once."""
    if not dedupe:
        return finish_all(start_landing(spark, layout))
    with few_states(spark, 1):  # each lane has its own
        queries = start_landing(spark, layout, dedupe)
    return finish_all(queries)


def read_raw(spark: SparkSession, layout: Layout) -> DataFrame:
    """The raw table, through the commit log of each lane."""
    return reduce(DataFrame.unionAll, [spark.read.schema(RAW_SCHEMA).parquet(part) for part in layout.raw_parts])


def raw_stream(spark: SparkSession, layout: Layout, files_per_batch: int | None = None) -> DataFrame:
    """The raw table as a stream (through the file sink's commit log), ``files_per_batch`` of each lane at a time."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reduce(DataFrame.unionAll, [reader.parquet(part) for part in layout.raw_parts])


def typed_rows(tagged: DataFrame, table: str) -> DataFrame:
    """The typed rows of one silver table from tagged raw records (before its rules)."""
    if table == "trades":
        return parse_trades(tagged)
    if table == "candles":
        return parse_candles(tagged)
    if table == "products":
        return parse_products(tagged)
    raise ValueError(f"unknown silver table {table!r}")


def silver_rows(raw: DataFrame, table: str, observe: bool = True) -> DataFrame:
    """Routes, types and checks one silver table's rows from raw records."""
    typed = typed_rows(tag_events(raw), table)
    return enforce(typed, RULES_BY_TABLE[table], observe_as=f"{table}_rules" if observe else None)


# Each silver table is partitioned by the UTC day of its own clock, so jobs that need
# some days (incremental refresh, backfills, daily reports) read only those folders.
SILVER_DAY = {"trades": ("trade_day", "trade_timestamp"), "candles": ("start_day", "start"),
              "products": ("ingest_day", "ingested_at")}


def with_day(rows: DataFrame, table: str) -> DataFrame:
    """Adds the silver table's day partition column."""
    day, clock = SILVER_DAY[table]
    return rows.withColumn(day, F.to_date(clock))


def start_silver_stream(spark: SparkSession, layout: Layout, table: str, raw: DataFrame | None = None,
                        continuous: bool = False):
    use_utc(spark)
    remember_progress(spark)
    source = raw if raw is not None else raw_stream(spark, layout)
    return write_stream(with_day(silver_rows(source, table), table), layout.silver(table),
                        layout.checkpoint(f"silver_{table}"), f"silver_{table}",
                        partition_by=[SILVER_DAY[table][0]], continuous=continuous)


def read_silver(spark: SparkSession, layout: Layout, table: str, days: list | None = None) -> DataFrame:
    """A silver table with its own columns; ``days`` reads only those day partitions."""
    day = SILVER_DAY[table][0]
    rows = spark.read.parquet(layout.silver(table))
    if days is not None:
        known = [d for d in days if d is not None]
        keep = F.col(day).isin(known) if known else F.lit(False)
        rows = rows.where(keep | F.col(day).isNull() if None in days else keep)
    return rows.drop(day, "batch_id")


def land_and_split(spark: SparkSession, layout: Layout, tables=SILVER_TABLES,
                   strict: bool = True) -> tuple[dict[str, StreamRun], dict[str, Exception]]:
    """Runs the landing stream, then each silver stream, each to the end of its input.

    A failing silver stream (a fail rule) does not stop the others.  With ``strict``
    the first failure is re-raised after all of them finished; otherwise the
    failures are returned next to the finished runs of silver streams.
    """
    land_topic(spark, layout)
    runs: dict[str, StreamRun] = {}
    failures: dict[str, Exception] = {}
    for table in tables:
        try:
            runs[table] = finish(start_silver_stream(spark, layout, table), spark)
        except Exception as error:
            failures[table] = error
    if strict and failures:
        raise next(iter(failures.values()))
    return runs, failures


# Silver inputs of each gold table.
GOLD_INPUTS = {"trade_summary": {"trades"}, "ohlc_hourly": {"candles"},
               "market_summary": {"products", "trades"}, "dim_time": {"trades"}}


def gold_frames(spark: SparkSession, layout: Layout, skip: set[str] = frozenset()) -> dict[str, DataFrame]:
    """The gold tables computed from the silver tables, leaving out those fed by ``skip``."""
    builders = {
        "trade_summary": lambda: T.trade_summary(read_silver(spark, layout, "trades")),
        "ohlc_hourly": lambda: C.ohlc_hourly(read_silver(spark, layout, "candles")),
        "market_summary": lambda: P.market_summary(read_silver(spark, layout, "products"),
                                                   read_silver(spark, layout, "trades")),
        "dim_time": lambda: time_dimension(read_silver(spark, layout, "trades")),
    }
    return {name: build() for name, build in builders.items() if not (GOLD_INPUTS[name] & set(skip))}


# Time-bucketed gold tables are partitioned by day, like the incremental refresh writes them.
GOLD_PARTITIONS = {"trade_summary": ["trade_day"], "dim_time": ["date"]}


def refresh_gold(spark: SparkSession, layout: Layout, skip: set[str] = frozenset(),
                 only: set[str] | None = None) -> dict[str, str]:
    """Replaces gold tables (all, or those in ``only``) with a recomputation from silver.

    Gold tables fed by a silver table in ``skip`` (one whose stream failed) keep
    their previous state.
    """
    use_utc(spark)
    paths = {}
    for name, frame in gold_frames(spark, layout, skip).items():
        if only is not None and name not in only:
            paths[name] = layout.gold(name)
            continue
        path = layout.gold(name)
        frame.write.mode("overwrite").partitionBy(*GOLD_PARTITIONS.get(name, [])).parquet(path)
        paths[name] = path
    return paths


def run_medallion_layers(spark: SparkSession, layout: Layout, strict: bool = True) -> dict[str, str]:
    """Raw, then the three silver streams, then the gold tables whose inputs changed.

    A gold table is recomputed only when one of its silver inputs committed new rows
    in this run (or it does not exist yet), so a run without new input rewrites
    nothing.  Returns every table's path by name.
    """
    runs, failures = land_and_split(spark, layout, strict=strict)
    changed = {table for table, run in runs.items() if run.batches > 0}
    due = {name for name, inputs in GOLD_INPUTS.items()
           if inputs & changed or not table_exists(spark, layout.gold(name))}
    gold = refresh_gold(spark, layout, skip=set(failures), only=due)
    return {"raw": layout.raw, **{t: layout.silver(t) for t in SILVER_TABLES}, **gold}


def table_counts(spark: SparkSession, tables: dict[str, str | DataFrame]) -> DataFrame:
    """One row per table, given as rows or by its path, with its row count (table_name, row_count)."""
    frames = [(spark.read.parquet(table) if isinstance(table, str) else table).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name, table in tables.items()]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


__all__ = ["Layout", "export_topic", "land_raw", "start_raw_stream", "silver_rows",
           "start_silver_stream", "land_and_split", "refresh_gold", "gold_frames", "table_counts"]
