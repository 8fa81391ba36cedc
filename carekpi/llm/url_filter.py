"""Judging URLs: rules for hosts and paths first, a logistic regression on character n-grams for the rest.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule], field: str) -> Column:
    """``field`` of the longest rule that fits, or null.  Rules are a short list, tried in one expression."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):  # the longest is tried first: it ends up outermost
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, field))).otherwise(found)
    return found


def character_ngrams(text: Column, sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """All substrings of the given lengths, the text marked at both ends."""
    marked = F.concat(F.lit("^"), text, F.lit("$"))
    grams = [F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - n + 1, F.lit(1))), lambda i, n=n: F.substring(marked, i, F.lit(n))) for n in sizes]
    return F.array_distinct(F.concat(*grams))


def judge_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame | None = None, sample: int = 2000, buckets: int = 1 << 14) -> DataFrame:
    """Per page: page_id, host, path, the rule that fits (or null), verdict and the model's probability of ``block``.

    The model learns from ``labelled`` (columns url, verdict); without it, from up to ``sample`` of the pages that a
    rule decides, those with the smallest hashes of their URLs.  Where nothing is labelled, pages without a rule are
    allowed.  A null URL, or one without ``://``, has an empty host and path and is judged by the model like any other.
    """
    judged = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    host, path = F.col("host"), F.col("path")
    judged = judged.select("page_id", "url", "host", "path", matching_rule(host, path, rules, "text").alias("rule"), matching_rule(host, path, rules, "verdict").alias("known"))
    if labelled is None:
        learned = judged.where("known IS NOT NULL").select("host", "path", F.col("known").alias("verdict"), F.xxhash64("url").alias("h")).orderBy("h", "host", "path").limit(sample)
    else:
        learned = labelled.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "verdict")
    features = HashingTF(numFeatures=buckets, binary=True, inputCol="grams", outputCol="features")
    grams = character_ngrams(F.concat("host", "path")).alias("grams")
    training = features.transform(learned.select(grams, (F.col("verdict") == "block").cast("double").alias("label"))).select("features", "label").cache()
    try:
        model = LogisticRegression(regParam=0.01, maxIter=50).fit(training) if training.take(1) else None
    finally:
        training.unpersist()
    if model is None:
        scored = judged.withColumn("score", F.lit(0.0))
    else:
        model.setProbabilityCol("probability")
        scored = model.transform(features.transform(judged.withColumn("grams", grams))).withColumn("score", vector_to_array("probability")[1])
    verdict = F.coalesce("known", F.when(F.col("score") > 0.5, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
