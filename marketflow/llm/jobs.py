"""Corpus jobs over the tables of a data folder, each returning one row per document, page or vector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketflow.llm.centroids import cluster_vectors
from marketflow.llm.common_lines import common_line_bitmaps, keep_lines
from marketflow.llm.importance import Models, fit_models, resample
from marketflow.llm.mixing import mix
from marketflow.llm.page_text import extract_page_text
from marketflow.llm.phrase_index import build_index, find_phrases
from marketflow.llm.repeated_passages import remove_repeated_passages
from marketflow.llm.shingle_join import similar_documents
from marketflow.llm.suffix_repeats import remove_repeated_strings
from marketflow.llm.target_draw import draw_like_target
from marketflow.llm.url_rules import judge_urls, mine_rules
from marketflow.llm.vector_neighbours import vector_neighbours

#: Host, path and verdict of the fixed URL rules.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

#: Share of the mixture's words by language.
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}


def _table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def quality_models(spark: SparkSession, folder: str, docs: DataFrame) -> Models:
    """Models of labelled documents; the target is good quality without toxic language."""
    labels = _table(spark, folder, "labels", "doc_id", "quality", "toxic")
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return fit_models(docs, labels.select("doc_id", kind.alias("kind")), "good")


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of each document for a corpus of good, non-toxic texts, and whether resampling takes it."""
    docs = _table(spark, folder, "documents", "doc_id", "text")
    return resample(docs, quality_models(spark, folder, docs)).select("doc_id", "log_importance", "sampled")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document loses because an earlier one has the same 50-word passage, and a digest of the rest."""
    docs = _table(spark, folder, "documents", "doc_id", "text")
    return remove_repeated_passages(docs, joined_by=" ").select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat ten-word phrases of benchmark items, and which items."""
    index = build_index(_table(spark, folder, "documents", "doc_id", "text"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return find_phrases(index, _table(spark, folder, "benchmark", "item_id", "text")).select(
        F.col("rank").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed: by the fixed rules, else by rules mined from labelled pages."""
    pages = _table(spark, folder, "pages", "page_id", "url")
    labels = _table(spark, folder, "labels", "doc_id", "quality", "toxic")
    rejected = (F.col("quality") == 0) | (F.col("toxic") == 1)
    mined = mine_rules(pages, labels.select(F.col("doc_id").alias("page_id"), rejected.alias("rejected")))
    return judge_urls(pages, spark.createDataFrame(URL_RULES, "host string, path string, verdict string"), mined)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many others each embedding is nearly equal to, and which one stands for its group."""
    return vector_neighbours(_table(spark, folder, "embeddings", "vec_id", "embedding")).select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document's set of five-word sequences, and the group of near copies that it belongs to."""
    return similar_documents(_table(spark, folder, "documents", "doc_id", "text")).select(
        F.col("rank").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return extract_page_text(_table(spark, folder, "pages", "page_id", "url", "html"))


def language_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often to take each document so that languages reach their shares of all words."""
    docs = _table(spark, folder, "documents", "doc_id", "text", "lang")
    return mix(docs, docs.select("doc_id", F.col("lang").alias("kind")), LANGUAGE_TARGETS).select("doc_id", "lang", "n_tokens", "rate")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes each document loses because a 200-byte string around them occurs elsewhere, and a digest of the rest."""
    return remove_repeated_strings(_table(spark, folder, "documents", "doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_like_draw(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn with better chances the more their words resemble those of the benchmark."""
    return draw_like_target(_table(spark, folder, "documents", "doc_id", "text"), _table(spark, folder, "benchmark", "text"))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines each document loses because five or more documents share them, and a digest of the rest."""
    docs = _table(spark, folder, "documents", "doc_id", "text")
    return keep_lines(docs, common_line_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of each embedding, how far it is from the centroid, and how tight the clusters are."""
    centroid = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    return cluster_vectors(_table(spark, folder, "embeddings", "vec_id", "embedding")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(centroid, 256).alias("centroid_sha256"),
    )
