"""Cleaning of a document corpus for training, in stages that each read what the one before has kept.

All stages take tables without rows and return none. Their documents may have further columns of any names. Repeated rows
share their fate. A null or empty text is never a near copy, never loses anything, and matches no benchmark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketflow.llm.importance import resample
from marketflow.llm.jobs import LANGUAGE_TARGETS, quality_models
from marketflow.llm.mixing import mix
from marketflow.llm.phrase_index import build_index, find_phrases
from marketflow.llm.repeated_passages import remove_repeated_passages
from marketflow.llm.rows import packed, row_rank
from marketflow.llm.shingle_join import similar_documents
from marketflow.sources.tables import new_workspace


def _apart(docs: DataFrame) -> DataFrame:
    """Id and text, with all other columns in `row`, so that columns an operator adds clash with none of the documents'."""
    return docs.select("doc_id", "text", packed(docs, "text").alias("row"))


def _together(docs: DataFrame, **changed: Column) -> list[Column]:
    """The documents' columns again, some of them with new values."""
    values = {"text": F.col("text")} | changed
    return [values.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns]


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that importance resampling towards good, non-toxic texts doesn't take.

    Documents that tie at the threshold are all kept.
    """
    return resample(_apart(docs), quality_models(spark, folder, docs)).where("sampled").select(_together(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; rows that repeat this id stay too."""
    first = similar_documents(docs).where("rank = component").select("rank").distinct()
    return _apart(docs).join(first, row_rank("doc_id") == F.col("rank"), "left_semi").select(_together(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has; documents of which nothing is left go."""
    cut = remove_repeated_passages(_apart(docs)).where("n_removed = 0 or n_removed < n_words")
    return cut.select(_together(docs, text=F.col("kept_text"), n_chars=F.length("kept_text").cast("long")))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a phrase of ten words from a benchmark."""
    found = find_phrases(build_index(docs), spark.read.parquet(f"{folder}/benchmark.parquet")).where(F.size("spans") > 0)
    return _apart(docs).join(found.select("rank"), row_rank("doc_id") == F.col("rank"), "left_anti").select(_together(docs))


def balance_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the rate at which to take each document, so that languages reach their shares of all words."""
    return mix(docs, docs.select("doc_id", F.col("lang").alias("kind")), LANGUAGE_TARGETS)


STAGES = [
    ("quality", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmarks", drop_benchmark_copies),
    ("mixing", balance_languages),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is a Parquet table in the shared folder."""
    docs, workspace = spark.read.parquet(f"{folder}/documents.parquet"), new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{workspace}/{number}")
        docs = spark.read.parquet(f"{workspace}/{number}")
    return docs
