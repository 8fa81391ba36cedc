"""Near-duplicate documents by SimHash: fingerprints of word shingles that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carekpi.llm.batches import by_bytes, with_columns
from carekpi.llm.components import connected_components, local_forest
from carekpi.llm.hamming_index import GrayIndex
from carekpi.session import cut_lineage

BATCH_BYTES = 4 << 20
GROUP = 16_384
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def simhash(text: str, shingle: int) -> int:
    """The fingerprint of one text, as a signed 64-bit integer.

    Words are runs of anything but ASCII white space, A-Z in lower case.  Every shingle of consecutive words votes with
    its XXH64 (seed 42); a bit is set if more than half of them have it.  Fewer words make one shingle; none, zero.
    """
    found = text.encode("utf-8", "replace").translate(_LOWER).split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]).tolist()
    last = ends[min(shingle, len(found)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a : b - 1], 42) for a, b in zip([0, *ends], last, strict=False)], np.uint64)
    votes = np.zeros(64, np.int64)
    for block in np.array_split(hashes, len(hashes) // 100_000 + 1):
        votes += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """Replace ``text`` by the column simhash.  A null text has no words."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, text, BATCH_BYTES):
            values = [simhash(t or "", shingle) for t in batch.column(text).to_pylist()]
            yield with_columns(batch.drop_columns([text]), {"simhash": pa.array(values, pa.int64())})

    docs = docs.drop("simhash")
    fields = [f for f in docs.schema.fields if f.name != text]
    return docs.mapInArrow(compute, T.StructType([*fields, T.StructField("simhash", T.LongType())]))


def finer_masks(mask: int, bits: int) -> list[int]:
    """Cut the bits outside ``mask`` into one part more than ``bits``, and add each part to it.

    Two values that agree within the mask and differ in at most ``bits`` bits agree in one of the parts, too.
    """
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << int(b) for b in part) for part in np.array_split(free, bits + 1)]


def shared_patterns(distinct: DataFrame, bits: int, group: int = GROUP) -> DataFrame:
    """Group fingerprints (id, simhash) by masked bit patterns, so that close ones meet in one group at least.

    Patterns that more than ``group`` fingerprints share are made longer until fewer do: with only 13 bits free, no
    more than 8,192 can, so ``group`` may not be less.  Fingerprints that share a pattern with no other are left out.
    """
    if group < 1 << 13:
        raise ValueError("a group must hold 8,192 fingerprints at least")
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    rows, masks, small = distinct.select("id", "simhash", F.lit(0).cast("long").alias("mask")), [0], None
    while True:
        finer = {m: finer_masks(m, bits) for m in masks}
        table = distinct.sparkSession.createDataFrame([(signed(m), signed(p)) for m, parts in finer.items() for p in parts], "mask long, finer long")
        spread = rows.join(F.broadcast(table), "mask").select("id", "simhash", F.col("finer").alias("mask")).withColumn("pattern", F.col("simhash").bitwiseAND(F.col("mask")))
        sizes = spread.groupBy("mask", "pattern").agg(F.count("*").alias("n")).where("n > 1")
        sized = cut_lineage(spread.join(sizes, ["mask", "pattern"]))
        done = sized.where(F.col("n") <= group).select("id", "simhash", "mask", "pattern")
        small = done if small is None else small.unionByName(done)
        rows, masks = sized.where(F.col("n") > group).select("id", "simhash", "mask"), [p for parts in finer.values() for p in parts]
        if not rows.take(1):
            return small


def near_links(distinct: DataFrame, bits: int, group: int = GROUP) -> DataFrame:
    """Links that join all fingerprints which chains of at most ``bits`` differing bits join.

    ``distinct`` has one row per fingerprint (simhash) with an id.  The groups that share a pattern are searched with an
    index in Gray order, many groups in one task.  A task leaves no more links than it saw fingerprints.
    """
    buckets = 4 * int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = shared_patterns(distinct, bits, group).select("id", "simhash", F.pmod(F.xxhash64("mask", "pattern"), F.lit(buckets)).alias("bucket"))

    def link(rows: pa.Table) -> pa.Table:
        values, first = np.unique(rows.column("simhash").to_numpy().view(np.uint64), return_index=True)
        ids = rows.column("id").to_numpy()[first]
        index = GrayIndex(values)
        a, b = np.empty(0, np.int64), np.empty(0, np.int64)
        for start in range(0, len(ids), 4096):
            query, value = index.search(values[start : start + 4096], bits)
            a, b = local_forest(np.concatenate([a, ids[start + query]]), np.concatenate([b, ids[value]]))
        return pa.table({"a": a, "b": b})

    return grouped.groupBy("bucket").applyInArrow(link, "a long, b long")


def fingerprint_classes(hashed: DataFrame, key: str, bits: int) -> DataFrame:
    """Per distinct simhash the component_id: the smallest ``key`` of all rows that links reach."""
    distinct = hashed.groupBy("simhash").agg(F.min(key).alias("id"))
    components = connected_components(near_links(distinct, bits))
    return distinct.join(components, "id", "left").select("simhash", F.coalesce("component_id", "id").alias("component_id"))


def simhash_groups(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """Per document: doc_id, simhash and component_id, the smallest doc_id that links reach.

    Two documents are linked if their fingerprints differ in at most ``bits`` bits; documents without words share the
    fingerprint zero.  Documents of one fingerprint count as one in the search.
    """
    hashed = cut_lineage(fingerprints(docs.select("doc_id", "text"), shingle))
    return hashed.join(fingerprint_classes(hashed, "doc_id", bits), "simhash").select("doc_id", "simhash", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """The documents, of each group of near duplicates only one row: that with the smallest doc_id.

    Among rows that share this doc_id, the smallest hash of the text decides.  A row without a doc_id stays only if no
    row of its group has one.
    """
    rows = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()))  # doc_id may be null or repeated
    hashed = cut_lineage(fingerprints(rows.select("_row", "doc_id", F.xxhash64("text").alias("_hash"), "text"), shingle))
    grouped = hashed.join(fingerprint_classes(hashed, "_row", bits), "simhash")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_hash", "_row"))
    kept = grouped.groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def simhash_report(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """The groups with fingerprints as 16 hexadecimal digits."""
    groups = simhash_groups(docs, shingle, bits)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
