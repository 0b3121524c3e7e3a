"""Captured stream files: records read incrementally from a folder of landed files.

Each file is discovered once by the file stream source (its log lives in the
checkpoint); every record keeps the path of its file and the file's landing
(modification) time from Spark's hidden ``_metadata`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.json import decode_utf8
from marketflow.sources.replay import REPLAY_MAX_FILE_AGE


def captured_file_stream(spark: SparkSession, folder: str, schema: str, fmt: str = "parquet",
                         files_per_batch: int = 50, body: str = "body") -> DataFrame:
    """New captured files as a stream, oldest landing first, with file path and landing time.

    Adds ``file_path``, ``file_modified`` and ``raw`` (``body`` as text) to the
    records of ``schema``; no record is parsed or filtered.
    """
    records = (spark.readStream.format(fmt).schema(schema)
               .option("maxFilesPerTrigger", files_per_batch)
               .option("maxFileAge", REPLAY_MAX_FILE_AGE)
               .load(folder))
    raw = decode_utf8(F.col(body)) if dict(records.dtypes).get(body) == "binary" else F.col(body)
    return records.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        "*", raw.alias("raw"))
