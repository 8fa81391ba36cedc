"""Preparing a corpus for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir), works on all documents that the stage before kept, and returns a
DataFrame.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carekpi.llm.bpe import bpe_encode
from carekpi.llm.decontamination import find_leaks, without_leaks
from carekpi.llm.language_id import UNKNOWN, predict_language, train
from carekpi.llm.pii import replace_entities
from carekpi.llm.queries import SURROGATE_KEY
from carekpi.llm.simhash_dedup import without_near_duplicates
from carekpi.session import scratch_path
from carekpi.sources.tables import read_table


def _sized(docs: DataFrame) -> DataFrame:
    """n_chars of the text as it is now, where the table has that column."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def _apart(docs: DataFrame, work: Callable[[DataFrame], DataFrame], used: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """Work on ``docs`` while all columns but those ``used`` have other names, so that none clashes with what is added."""
    names = [c if c in used else f"column {i}" for i, c in enumerate(docs.columns)]
    return work(docs.toDF(*names)).select(names).toDF(*docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; a missing ``lang`` is filled in."""

    def identify(docs: DataFrame) -> DataFrame:
        known = predict_language(docs, train(docs)).where(F.col("lang_pred") != UNKNOWN)
        return known.withColumn("lang", F.coalesce("lang", "lang_pred"))

    return _apart(docs, identify, ("doc_id", "text", "lang"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each group of near duplicates."""
    return _apart(docs, lambda docs: without_near_duplicates(docs, shingle=3, bits=2))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    benchmark = read_table(spark, tables_dir, "benchmark")
    return _sized(_apart(docs, lambda docs: without_leaks(find_leaks(docs, benchmark))))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data and secrets."""
    return _sized(_apart(docs, lambda docs: replace_entities(docs, SURROGATE_KEY)))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, packed as little-endian unsigned 32-bit integers, and their number."""
    encoded = bpe_encode(docs.select("doc_id", "lang", "source", "text")).drop("text")
    return encoded.withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", cut_benchmark_passages),
    ("personal_data", replace_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored in the shared folder and read by the next."""
    docs = read_table(spark, tables_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
