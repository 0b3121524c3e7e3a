"""Jobs that change stored tables in place: replaying corrected records, publishing gold together."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.time import use_utc
from marketflow.operators.corrections import RECORD_KEY, TARGETS, corrected_rows, judge_corrections, with_corrections
from marketflow.operators.envelope import quarantine_unrouted
from marketflow.operators.quality import RULES_BY_TABLE, enforce
from marketflow.operators.time_dim import time_dimension
from marketflow.plans.silver import (
    parsed_candles, parsed_products, parsed_trades, silver_candles, silver_products, silver_trades, tagged_records,
)
from marketflow.sources.tables import new_workspace
from marketflow.sources.versions import Versions
from marketflow.streaming.incremental import GOLD_OF_PARTS, PARTS

#: Event types that producers are known to get wrong, and what they mean.
CORRECTIONS = {"Ticker": "ticker"}

LEDGER = "partition int, offset bigint, reason string, event_type string, outcome string, target string, rows_added bigint"


class SilverStore:
    """Stored typed tables with their quarantine, to which corrected records can be added.

    Rows are added in batches, each in a folder of its own::

        silver/<table>/batch=<id>     typed rows
        ledger/batch=<id>             what became of each record in quarantine
        state/                        published versions of: batches, the ids that count; quarantine

    Readers take only the batches that the current version of ``state`` lists.  So a batch's rows,
    its ledger and the smaller quarantine take effect in one step, and a batch that was cut off
    counts for nothing and is simply done again.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root, self.state = spark, root, Versions(spark, f"{root}/state")

    def _batches(self) -> DataFrame:
        if self.state.readable():
            return self.state.read("batches")
        return self.spark.createDataFrame([], "batch string")

    def _counted(self, folder: str) -> DataFrame:
        batches = [r.batch for r in self._batches().collect()]  # one for each run that added rows
        return self.spark.read.parquet(f"{self.root}/{folder}").where(F.col("batch").isin(batches)).drop("batch")

    def table(self, name: str) -> DataFrame:
        """The rows of a typed table."""
        return self._counted(f"silver/{name}")

    def ledger(self) -> DataFrame:
        """What became of quarantined records in each replay."""
        return self._counted("ledger")

    def quarantine(self) -> DataFrame:
        """The records that are in no typed table."""
        return self.state.read("quarantine")

    def _add(self, tables: dict[str, DataFrame], quarantine: DataFrame, batch: str) -> None:
        for name, rows in tables.items():
            rows.write.parquet(f"{self.root}/silver/{name}/batch={batch}")
        own = self.spark.createDataFrame([(batch,)], "batch string")
        self.state.publish({"batches": self._batches().unionAll(own).coalesce(1), "quarantine": quarantine})

    def add(self, tables: dict[str, DataFrame], quarantine: DataFrame) -> None:
        """Adds typed rows, and puts a new collection of unrouted records in the place of the quarantine.

        Records that were replayed before stay out of it, even if they are collected again.
        """
        batch = uuid.uuid4().hex
        if self.state.readable():
            done = self.ledger().where("outcome = 'replayed'")
            quarantine = quarantine.join(done, RECORD_KEY, "left_anti")
        self.spark.createDataFrame([], LEDGER).write.parquet(f"{self.root}/ledger/batch={batch}")
        self._add(tables, quarantine, batch)

    def replay(self, corrections: dict[str, str]) -> DataFrame:
        """Moves records whose event type can be corrected from the quarantine to the typed tables.

        Returns what became of each record that was in quarantine.  A second run finds none of
        the replayed records there any more, so it adds nothing.
        """
        batch, quarantine = uuid.uuid4().hex, self.quarantine()
        records = with_corrections(quarantine, corrections)
        path = f"{self.root}/ledger/batch={batch}"
        judge_corrections(records).write.parquet(path)
        ledger = self.spark.read.schema(LEDGER).parquet(path)
        replayed = ledger.where("outcome = 'replayed'").select(*RECORD_KEY)
        rows = {table: corrected_rows(records, route).where("stays").join(replayed, RECORD_KEY, "left_semi").drop(*RECORD_KEY, "fails", "stays")
                for route, (table, _) in TARGETS.items()}
        self._add(rows, quarantine.join(replayed, RECORD_KEY, "left_anti"), batch)
        return ledger


def replay_quarantine(spark: SparkSession, data_dir: str, corrections: dict[str, str] = CORRECTIONS) -> DataFrame:
    """Stores the typed tables and the quarantine of a topic, then replays records whose event type was only misspelt."""
    store = SilverStore(spark, new_workspace(spark, "replay-quarantine"))
    records = tagged_records(spark, data_dir, distinct=True).drop("doc", "event_type", "route")
    typed = {"trades": silver_trades(spark, data_dir), "candles": silver_candles(spark, data_dir), "products": silver_products(spark, data_dir)}
    store.add(typed, quarantine_unrouted(records))
    return store.replay(corrections)


def publish_gold(versions: Versions, new: dict[str, DataFrame], arrived: DataFrame) -> int:
    """Publishes the gold tables as they are with new typed rows: trades, candles and products.

    A version also holds the sums that its gold tables are made of.  The next one adds its new
    rows to these, so it never reads old ones.  ``arrived`` has one row, ``arrived_until``.
    """
    old = bool(versions.readable())

    def part(name: str) -> DataFrame:
        own = PARTS[name].reduce(new[PARTS[name].table])
        return PARTS[name].merge(own.unionByName(versions.read(name)) if old else own)

    times = time_dimension(new["trades"])
    return versions.publish({
        **{name: part(name) for name in PARTS}, **GOLD_OF_PARTS,
        "dim_time": times.unionByName(versions.read("dim_time")) if old else times, "arrived": arrived,
    })


def publish_gold_versions(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    """Publishes the gold tables after each week of arrivals; what a new session finds: rows of each table and version."""
    tagged = tagged_records(spark, data_dir)
    week = F.date_trunc("week", "timestamp")
    weeks = tagged.groupBy(week.alias("week")).agg(F.max("timestamp").alias("arrived_until")).orderBy("week").collect()
    versions = Versions(spark, new_workspace(spark, "gold-versions"), keep)
    parsers = {"trades": parsed_trades, "candles": parsed_candles, "products": parsed_products}
    for row in weeks:
        records = tagged.where(week == F.lit(row.week))
        new = {name: enforce(parse(records), RULES_BY_TABLE[name]) for name, parse in parsers.items()}
        publish_gold(versions, new, spark.createDataFrame([(row.arrived_until,)], "arrived_until timestamp"))
    return readable_gold(use_utc(spark.newSession()), versions.root, keep)


def readable_gold(spark: SparkSession, root: str, keep: int = 3) -> DataFrame:
    """One row per readable version and gold table: version, table_name, row_count, arrived_until, is_current."""
    versions = Versions(spark, root, keep)
    found = versions.readable()
    return reduce(DataFrame.unionAll, [
        versions.read(name, number).agg(F.count("*").alias("row_count")).crossJoin(versions.read("arrived", number)).select(
            F.lit(number).alias("version"), F.lit(name).alias("table_name"), "row_count", "arrived_until",
            F.lit(number == max(found)).alias("is_current"))
        for number in found for name in (*GOLD_OF_PARTS, "dim_time")
    ], spark.createDataFrame([], "version int, table_name string, row_count long, arrived_until timestamp, is_current boolean"))
