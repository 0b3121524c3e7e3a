"""Replayable file exports of a topic or feed.

A live topic is read with the Kafka source (``broker.kafka_options``).  An exported
topic (or captured feed) is replayed from Parquet files: the export writes the rows
in arrival order into files of at most ``records_per_file`` rows, and the stream
takes ``files_per_batch`` files per micro-batch, which bounds the batch size the same
way ``maxOffsetsPerTrigger`` does for Kafka.
"""

from __future__ import annotations

import os
import re
import time

from pyspark.sql import DataFrame, SparkSession

from marketflow.sources.tables import local_path

# Files of a replayed export may carry old arrival times; none may be skipped as aged.
REPLAY_MAX_FILE_AGE = "36500d"

_PART = re.compile(r"part-(\d+)-.*?(?:-c(\d+))?\.[a-z]+(?:\.parquet)?$")


def export_in_order(rows: DataFrame, folder: str, order: list[str], records_per_file: int,
                    partition_by: list[str] | None = None,
                    tasks: int | None = None, mode: str = "error", within: tuple[str, ...] = ()) -> str:
    """Writes ``rows`` sorted by ``order`` into files of at most ``records_per_file`` rows.

    Rows are range-partitioned on ``order`` so each task writes one contiguous slice,
    in order; rows that are equal in ``order`` stay together, sorted by ``within``.  On a local or mounted file system the files' modification times are
    then set to follow that order (partition folders in name order, then task and
    file number), because a file stream takes files oldest first.
    """
    n = tasks or max(1, rows.sparkSession.sparkContext.defaultParallelism)
    writer = (rows.repartitionByRange(n, *order).sortWithinPartitions(*order, *within)
              .write.mode(mode).option("maxRecordsPerFile", records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    _order_modification_times(folder)
    return folder


def _order_modification_times(folder: str) -> None:
    root = local_path(folder)
    if root is None:
        return
    files = []
    for dirpath, _, names in os.walk(root):
        for name in names:
            match = _PART.match(name)
            if match and not name.startswith("."):
                part_dir = os.path.relpath(dirpath, root)
                files.append((part_dir, int(match.group(1)), int(match.group(2) or 0), os.path.join(dirpath, name)))
    files.sort()
    base = time.time() - len(files) - 10
    for i, (part_dir, _, _, path) in enumerate(files):
        stamp = base + i
        os.utime(path, (stamp, stamp))


def replay_stream(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = 1,
                  base: str | None = None) -> DataFrame:
    """A stream over an export folder, oldest file first, ``files_per_batch`` files per batch.

    Without ``files_per_batch``, a batch takes all that has come.
    ``folder`` may be a pattern; ``base`` is then the folder below which partition columns begin.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", REPLAY_MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if base:
        reader = reader.option("basePath", base)
    return reader.parquet(folder)
