"""Filtering of pages by their URLs: fixed host and path rules, and rules mined from labelled pages."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, functions as F

#: The item that stands for a rejected page in the mined baskets; no URL part can equal it.
REJECTED = "\x00rejected"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"^(?s)(?:(?!://).)*://([^/?#]*)([^?#]*)"


def url_host(url: str) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; empty without ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def url_parts(url: str) -> Column:
    """Distinct tokens of a URL: scheme, host, its parent domains, path segments and query keys, each with its kind."""
    labels = F.split(url_host(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat(F.lit("host:"), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    segments = F.transform(F.split(url_path(url), "/"), lambda x: F.concat(F.lit("path:"), x))
    keys = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]*)"), 1), lambda x: F.concat(F.lit("query:"), x))
    scheme = F.array(F.concat(F.lit("scheme:"), F.substring_index(url, "://", 1)))
    found = F.array_distinct(F.concat(scheme, domains, segments, keys))
    return F.when(F.contains(url, F.lit("://")), F.filter(found, lambda x: ~x.isin("host:", "path:", "query:"))).otherwise(F.array().cast("array<string>"))


def mine_rules(
    pages: DataFrame, labels: DataFrame, min_support: float = 0.002, min_confidence: float = 0.6, min_pages: int = 20,
    id_column: str = "page_id", url_column: str = "url",
) -> DataFrame:
    """URL part combinations that mark rejected pages, by FP-growth over labelled pages.

    labels has a page's id and the boolean `rejected`. A rule needs `min_support` of the labelled pages, and at least
    `min_pages` of them. Returns `parts`, `confidence` and `support` of each rule that
    reaches both limits, leaving out those that a part of the same combination already matches with at least the same confidence.
    """
    baskets = pages.select(F.col(id_column).alias("id"), url_parts(url_column).alias("parts")).join(
        labels.select(F.col(id_column).alias("id"), "rejected").dropna().groupBy("id").agg(F.max("rejected").alias("rejected")), "id",
    ).select(F.when(F.col("rejected"), F.array_append("parts", F.lit(REJECTED))).otherwise(F.col("parts")).alias("items"))
    support = min(1.0, max(min_support, min_pages / max(1, baskets.count())))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0] == REJECTED).select(
        F.array_sort("antecedent").alias("parts"), "confidence", "support",
    ).withColumn("rule", F.xxhash64("parts"))
    simpler = rules.select("rule", F.explode("parts").alias("part"), "parts", "confidence").alias("a").join(
        rules.select(F.explode("parts").alias("part"), F.col("parts").alias("less"), F.col("confidence").alias("as_sure")).alias("b"), "part",
    ).where((F.size("less") < F.size("parts")) & (F.col("as_sure") >= F.col("confidence")) & (F.size(F.array_except("less", "parts")) == 0))
    return rules.join(simpler.select("rule").distinct(), "rule", "left_anti").drop("rule")


def mined_confidence(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """The surest mined rule that each page's URL matches, as `id` and `confidence`; pages that match none are left out.

    An inverted index finds candidates: each rule is filed under the rarest of its parts, the one in fewest rules.
    """
    filed = rules.withColumn("rule", F.monotonically_increasing_id()).select("*", F.explode("parts").alias("part"))
    spread = filed.groupBy("part").agg(F.count("*").alias("n"))
    index = filed.join(spread, "part").groupBy("parts", "confidence").agg(F.min_by("part", F.struct("n", "part")).alias("part"))
    found = pages.select(F.col(id_column).alias("id"), url_parts(url_column).alias("found"))
    return (
        found.select("id", "found", F.explode("found").alias("part")).join(index, "part")
        .where(F.size(F.array_except("parts", "found")) == 0)
        .groupBy("id").agg(F.max("confidence").alias("confidence"))
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, mined: DataFrame, id_column: str = "page_id", url_column: str = "url",
) -> DataFrame:
    """Judge every page by its URL.

    rules has `host`, `path` and `verdict` (allow or block). A rule fits its host and all subdomains if the URL's path
    starts with the rule's path; the longest fitting rule decides, and of equally long ones the first in order. Where
    none fits, a page is blocked if a mined rule matches it, and allowed otherwise.

    Returns the id, `host`, `path`, `rule` (host and path of the rule, or null) and `verdict`. A URL that is null or
    has no :// has empty host and path and is allowed. Ids must be unique among pages with mined matches.
    """
    parts = pages.select(F.col(id_column), F.col(url_column).alias("url"), url_host(url_column).alias("host"), url_path(url_column).alias("path"))
    listed = rules.agg(F.array_sort(F.collect_set(F.struct(
        (-F.length(F.concat("host", "path"))).alias("order"), F.concat("host", "path").alias("rule"), "host", "path", "verdict",
    ))).alias("listed")).first()["listed"]
    fitting = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in reversed(listed):
        inside = (F.col("host") == r["host"]) | F.col("host").endswith("." + r["host"])
        fitting = F.when(inside & F.col("path").startswith(r["path"]), F.struct(F.lit(r["rule"]).alias("rule"), F.lit(r["verdict"]).alias("verdict"))).otherwise(fitting)
    sure = mined_confidence(pages, mined, id_column, url_column).withColumnRenamed("id", id_column)
    return parts.withColumn("fitting", fitting).join(sure, id_column, "left").select(
        id_column, "host", "path", F.col("fitting.rule").alias("rule"),
        F.coalesce("fitting.verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")).alias("verdict"), "confidence",
    )
