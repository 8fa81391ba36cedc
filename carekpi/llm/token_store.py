"""Token ids on disk: documents in order, each compressed by itself with a shared dictionary.

A store is a folder with two Parquet tables.  ``dictionary`` has one row: the zstandard dictionary, its SHA-256, the
width of an id in bytes.  ``blocks`` has one row for every run of documents: their ids and token counts, the offset
of each compressed document in ``data``, the hash of the dictionary they need, and the first and last document id.  One
short document can thus be read from its block without reading other files or unpacking its neighbours.  Blocks of a part follow each other, and parts follow each
other by document id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carekpi.llm.batches import by_bytes, with_columns
from carekpi.llm.library_tokens import id_encoder, library_tokenizer
from carekpi.llm.word_pieces import read_tokenizer, tokenizer_path

ENCODE_BYTES = 16 << 20  # of text encoded at once: the more, the fewer distinct words in proportion
BLOCK_BYTES = 2 << 20  # of text whose ids make one block
BLOCKS = "part int, block int, start_in_part long, dictionary_hash string, first_doc long, last_doc long, doc_ids array<long>, lengths array<long>, offsets array<long>, data binary"


def train_dictionary(samples: list[bytes], size: int = 32_768) -> bytes:
    """A zstandard dictionary from serialized id arrays; where they are too few to train one, their end itself."""
    try:
        return zstandard.train_dictionary(size, samples, level=1).as_bytes()
    except zstandard.ZstdError:
        return (b"\0" * 8 + b"".join(samples))[-size:]


def write_token_store(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 1, sample: int = 500, parts: int | None = None) -> None:
    """Encode every whole text, append ``end_id``, and write all ids to a new store at ``path`` by ascending doc_id.

    A null or empty text has the end id only.  An empty table gives a store without blocks.  The dictionary is
    trained on up to ``sample`` documents, of each at most 16,000 ids; that choice changes sizes, not contents.
    """
    spark = docs.sparkSession
    content = read_tokenizer(tokenizer_path(tokenizer, "word_bpe_49k.json"))
    width = 2 if max(library_tokenizer(content).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", ENCODE_BYTES):
            yield from by_bytes([with_columns(batch, {"ids": id_encoder(content)(batch.column("text"))})], "text", BLOCK_BYTES)

    def serialized(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [np.append(np.frombuffer(v, "<u4"), np.uint32(end_id)).astype(f"<u{width}") for v in batch.column("ids").to_pylist()]

    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encoded(batches):
            yield pa.RecordBatch.from_arrays([pa.array([v[:16_000].tobytes() for v in serialized(batch)], pa.binary())], names=["ids"])

    dictionary = train_dictionary([r.ids for r in docs.limit(sample).mapInArrow(samples, "ids binary").collect()])
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, width, dictionary)], "hash string, width int, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary))
        part, start = TaskContext.get().partitionId(), 0
        for number, batch in enumerate(encoded(batches)):
            arrays = serialized(batch)
            packed = [packer.compress(a.tobytes()) for a in arrays]
            lengths = [len(a) for a in arrays]
            offsets = [0, *np.cumsum([len(p) for p in packed]).tolist()]
            ids = batch.column("doc_id")
            bounds = pc.min_max(ids).as_py()  # nulls don't count
            row = [part, number, start, digest, bounds["min"], bounds["max"], ids.to_pylist(), lengths, offsets, b"".join(packed)]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            names = [f.split()[0] for f in BLOCKS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=names)
            start += sum(lengths)

    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: doc_id, start (ids of all documents before it), and its ids.

    The ids are packed as little-endian unsigned 32-bit integers.
    """
    known = spark.read.parquet(f"{path}/dictionary").first()
    stored = spark.read.parquet(f"{path}/blocks")
    sizes = stored.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))
    digest, width, dictionary = known["hash"], known["width"], bytes(known["dictionary"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for row in range(batch.num_rows):
                start, hashed, doc_ids, lengths, offsets, data = (batch.column(i)[row].as_py() for i in range(6))
                if hashed != digest:
                    raise ValueError("a block needs another dictionary than the store has")
                ids = [np.frombuffer(reader.decompress(data[a:b]), f"<u{width}").astype("<u4").tobytes() for a, b in zip(offsets, offsets[1:], strict=False)]
                starts = start + np.cumsum([0, *lengths[:-1]])
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"])

    located = stored.join(F.broadcast(starts), "part")
    return located.select((F.col("part_start") + F.col("start_in_part")).alias("start"), "dictionary_hash", "doc_ids", "lengths", "offsets", "data").mapInArrow(unpack, "doc_id long, start long, ids binary")


def read_document(spark: SparkSession, path: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, unpacking nothing else; None if the store lacks it."""
    wanted = F.lit(doc_id).cast("long")
    at = F.array_position("doc_ids", wanted).cast("int")
    near = spark.read.parquet(f"{path}/blocks").where((F.col("first_doc") <= wanted) & (F.col("last_doc") >= wanted))
    found = near.where(F.array_contains("doc_ids", wanted))
    frame = "substring(data, CAST(offsets[at - 1] AS INT) + 1, CAST(offsets[at] - offsets[at - 1] AS INT)) AS frame"
    row = found.withColumn("at", at).selectExpr(frame).first()
    if row is None:
        return None
    known = spark.read.parquet(f"{path}/dictionary").first()
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(known["dictionary"])))
    return np.frombuffer(reader.decompress(bytes(row["frame"])), f"<u{known['width']}").astype(np.uint32)


def store_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: start, number of ids and the CRC-32 of its ids."""
    read = read_token_store(spark, path)
    return read.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
