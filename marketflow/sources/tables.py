"""Locating input tables and the shared folder where jobs write their tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketflow.sources.versions import Versions


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write their tables and stream checkpoints under it, so that lost executors
    never lose state.  Only a local-mode session without the setting gets a fresh
    temporary folder, which is then registered as its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="marketflow-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def _stored(spark: SparkSession, name: str) -> Versions:
    return Versions(spark, f"{shared_dir(spark)}/tables/{name}")


def refreshed(rows: DataFrame, name: str) -> DataFrame:
    """Store the rows as the new state of a table, and return the stored table.

    The state is found by any session with the same shared folder, through
    :func:`current_table`, and by this one as the view ``name``.  Readers never see half a
    table, and a failed refresh leaves the one before in place.
    """
    stored = _stored(rows.sparkSession, name)
    stored.publish({name: rows})
    return current_table(rows.sparkSession, name)


def current_table(spark: SparkSession, name: str) -> DataFrame:
    """The newest refresh of a stored table, whichever session wrote it; also put under the view ``name``."""
    rows = _stored(spark, name).read(name)
    rows.createOrReplaceTempView(name)
    return rows


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote storage."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path if os.path.isabs(path) else None


def table_exists(spark: SparkSession, path: str) -> bool:
    """True once a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return False
        raise
    return True
