"""Jobs over a folder of text tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carekpi.llm.bpe import bpe_round_trip
from carekpi.llm.decontamination import leak_report
from carekpi.llm.embedding_dedup import embedding_groups
from carekpi.llm.labelled_urls import labelled_urls
from carekpi.llm.language_id import identify_languages
from carekpi.llm.packing import packing_report
from carekpi.llm.pii import replace_entities
from carekpi.llm.repeated_passages import repeats_report
from carekpi.llm.simhash_dedup import simhash_report
from carekpi.llm.token_alignment import alignment_report
from carekpi.llm.token_counts import count_tokens
from carekpi.llm.token_store import store_digests, write_token_store
from carekpi.llm.url_filter import Rule, judge_urls
from carekpi.session import scratch_path
from carekpi.sources.tables import read_table

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]
SURROGATE_KEY = "corpus"  # set an own secret key where texts leave the house


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash of three-word shingles differs in two bits at most."""
    return simhash_report(read_table(spark, tables_dir, "documents"), shingle=3, bits=2)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.9 or more."""
    return embedding_groups(read_table(spark, tables_dir, "embeddings"), least=0.9)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe_round_trip(read_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 2048 tokens."""
    return count_tokens(read_table(spark, tables_dir, "documents"), limit=2048)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL: by a rule, or else by a model of labelled URLs."""
    labelled = spark.createDataFrame(labelled_urls(), "url string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES, labelled)


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to a store in the shared folder, and describe what it holds."""
    path = scratch_path(spark, "token_ids")
    write_token_store(read_table(spark, tables_dir, "documents"), path)
    return store_digests(spark, path)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with the documents marked that training did not see."""
    return identify_languages(read_table(spark, tables_dir, "documents"))


def documents_without_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data and secrets replaced by surrogates."""
    replaced = replace_entities(read_table(spark, tables_dir, "documents"), SURROGATE_KEY)
    return replaced.select("doc_id", "text", "n_replaced")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left of every document after removal of 20-word passages that occur earlier."""
    return repeats_report(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document shares with the benchmark items."""
    return leak_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how common these links are."""
    return alignment_report(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document lies in training sequences of 1024 tokens."""
    return packing_report(read_table(spark, tables_dir, "documents"), size=1024)
