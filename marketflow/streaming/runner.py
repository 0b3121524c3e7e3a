"""Starting, stopping and collecting the metrics of streaming queries."""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


PROGRESS_SETTING = "spark.sql.streaming.numRecentProgressUpdates"
REMEMBERED_BATCHES = 100_000


@dataclass
class StreamRun:
    """A finished (or stopped) query's name, input rows and observed metrics per micro-batch."""
    name: str
    batches: int = 0
    input_rows: list[int] = field(default_factory=list)
    observed: list[dict] = field(default_factory=list)


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_CHANGES = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Streams that start inside take these settings; afterwards the session has its own again."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def few_states(spark, partitions: int):
    """Streams that start inside keep their state in ``partitions`` parts, on disk.

    Each micro-batch writes to every part, whether it holds many rows or few, so streams of small
    micro-batches want few parts.  A micro-batch stores its changes, not a new image of the state.
    """
    return session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions),
                                    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
                                    STATE_CHANGES: "true"})


def write_stream(frame: DataFrame, path: str, checkpoint: str, name: str,
                 partition_by: list[str] | None = None, continuous: bool = False) -> StreamingQuery:
    """Appends ``frame`` to a Parquet table at ``path``.

    It ends after all available input, or with ``continuous`` goes on until it is stopped.
    """
    writer = (frame.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint)
              .queryName(name))
    writer = writer.trigger(processingTime="0 seconds") if continuous else writer.trigger(availableNow=True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start()


def remember_progress(spark) -> None:
    """Streams that start from now on remember the progress of ``REMEMBERED_BATCHES`` micro-batches, not only of the last 100."""
    spark.conf.set(PROGRESS_SETTING, str(REMEMBERED_BATCHES))


def finish(query: StreamingQuery, spark=None) -> StreamRun:
    """Waits for an available-now query to drain its input and gathers its metrics.

    A failed batch (for instance a fail rule) raises here; the sink never committed it.
    With ``spark``, the metrics must be those of all micro-batches: a run longer than what its
    session remembers is an error.
    """
    query.awaitTermination()
    progresses = list(query.recentProgress)
    if spark is not None and len(progresses) >= int(spark.conf.get(PROGRESS_SETTING)) - 1:
        raise RuntimeError(f"{query.name or query.id} ran for more micro-batches than {PROGRESS_SETTING} keeps")
    run = StreamRun(query.name or query.id)
    for progress in progresses:
        if progress.numInputRows or progress.observedMetrics:
            run.batches += 1
            run.input_rows.append(progress.numInputRows)
        if progress.observedMetrics:
            run.observed.append({"batch": progress.batchId,
                                 **{k: v.asDict() for k, v in progress.observedMetrics.items()}})
    return run


def finish_all(queries: list[StreamingQuery]) -> StreamRun:
    """Waits for several queries that run side by side, and adds up the metrics that they remember.

    One that fails does not stop the others; its error is raised after they ended.
    """
    whole, failures = StreamRun(queries[0].name), []
    for query in queries:
        try:
            run = finish(query)
        except Exception as error:
            failures.append(error)
            continue
        whole.batches += run.batches
        whole.input_rows += run.input_rows
        whole.observed += run.observed
    if failures:
        raise failures[0]
    return whole


def rule_counts(spark, run: StreamRun, table: str):
    """The violations a stream observed, one row per micro-batch and rule.

    Columns: table_name, batch, rule, rows (rows the batch parsed) and violations.
    """
    rows = []
    for batch in run.observed:
        for name, metrics in batch.items():
            if name == "batch":
                continue
            parsed = metrics.get("rows")
            rows.extend((table, batch["batch"], rule, parsed, count)
                        for rule, count in metrics.items() if rule != "rows")
    return spark.createDataFrame(
        rows, "table_name string, batch bigint, rule string, rows bigint, violations bigint")
