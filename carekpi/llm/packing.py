"""Packing tokenized documents into training sequences of a fixed size, with little padding.

Documents longer than a sequence are cut; all pieces are then placed by bounded-space best fit: each goes to the open
sequence whose free space it fills best.  A bit set of the free spaces finds that sequence at once.  Only so many
sequences stay open; when there is one more, the fullest is closed.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carekpi.llm.batches import by_bytes, with_columns
from carekpi.llm.byte_tokens import byte_encoder
from carekpi.llm.word_pieces import read_tokenizer, tokenizer_path
from carekpi.session import cut_lineage

BATCH_BYTES = 1 << 20
OPEN = 8192  # sequences that can still take a piece
GROUP = 1 << 17  # pieces packed by one task


def cut_points(n_tokens: int, size: int) -> list[int]:
    """Where a document's pieces start; all have ``size`` tokens but the first, which may have fewer."""
    return [0, *range(n_tokens % size or size, n_tokens, size)]


def best_fit(lengths: Iterable[int], size: int, space: int = OPEN) -> Iterator[tuple[int, int]]:
    """The sequence, numbered from 0, and the offset in it for each length as it comes.

    At most ``space`` sequences are open at a time.
    """
    waiting: defaultdict[int, list[int]] = defaultdict(list)  # free space -> open sequences
    free = opened = made = 0  # ``free`` has bit n set if an open sequence has room for just n more tokens
    for length in lengths:
        if fitting := free >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = waiting[room].pop()
            if not waiting[room]:
                free ^= 1 << room
            opened -= 1
        else:
            room, sequence, made = size, made, made + 1
        yield sequence, size - room
        if left := room - length:
            waiting[left].append(sequence)
            free |= 1 << left
            opened += 1
            if opened > space:
                fullest = (free & -free).bit_length() - 1
                waiting[fullest].pop()
                if not waiting[fullest]:
                    free ^= 1 << fullest
                opened -= 1


def tokenized_pieces(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, size: int = 1024) -> DataFrame:
    """Every whole text as ids, followed by ``end_id`` and cut into pieces of at most ``size`` ids.

    Returns doc_id, piece (from 0), start (ids of the document before it), length, and ids packed as little-endian
    unsigned 32-bit integers.  ``tokenizer`` is a file of the tokenizers library (default: ``byte_bpe_50k.json`` in
    TOKENIZER_DIR).  A null or empty text is one piece, the end id.  Rows that repeat a doc_id, or have none, are
    documents of their own.
    """
    content = read_tokenizer(tokenizer_path(tokenizer, "byte_bpe_50k.json"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(content)
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            rows = []
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                ids = np.append(encode(text or ""), np.uint32(end_id)).astype("<u4")
                starts = cut_points(len(ids), size)
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    rows.append((doc_id, piece, a, b - a, ids[a:b].tobytes()))
            types = (batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary())
            names = ["doc_id", "piece", "start", "length", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def pack_pieces(pieces: DataFrame, size: int = 1024, space: int = OPEN, group: int = GROUP) -> DataFrame:
    """Give every piece a sequence_id and its offset in that sequence; a sequence has no gaps between its pieces.

    ``pieces`` is any table with a column ``length`` of 1 to ``size``; columns sequence_id and offset are replaced.  It
    is stored in the shared folder, counted, and dealt evenly to tasks of about ``group`` pieces, so that each task
    packs many pieces, however large the table is.  They come in rounds of two pieces for each sequence that may be open,
    and in each round the long ones first, as the short ones fill gaps best.
    """
    pieces = cut_lineage(pieces.drop("sequence_id", "offset"))
    tasks = max(1, round(pieces.count() / group))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def lengths() -> Iterator[int]:
            for batch in batches:
                if batch.num_rows:
                    waiting.append(batch)
                    yield from batch.column("length").to_pylist()

        placed: list[tuple[int, int]] = []
        for place in best_fit(lengths(), size, space):
            placed.append(place)
            if len(placed) == waiting[0].num_rows:
                sequence, offset = (pa.array(c, pa.int64()) for c in zip(*placed, strict=True))
                yield with_columns(waiting.pop(), {"_number": sequence, "offset": offset})
                placed = []

    fields = [*pieces.schema.fields, T.StructField("_number", T.LongType()), T.StructField("offset", T.LongType())]
    turn = F.pmod(F.xxhash64(*pieces.columns), F.lit(-(-group // (2 * space))))
    order = [turn, F.desc("length"), *[c for c in pieces.columns if c != "length"]]  # the same in every attempt of a task
    dealt = pieces.repartition(tasks).sortWithinPartitions(*order).mapInArrow(place, T.StructType(fields))
    number = F.shiftleft(F.spark_partition_id().cast("long"), 40) + F.col("_number")
    return dealt.withColumn("sequence_id", number).drop("_number")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The ids of every sequence in one piece, and the doc_ids whose pieces it holds, in their order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    joined = F.aggregate("_parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(parts.alias("_parts")).select(
        "sequence_id", joined.alias("ids"), F.col("_parts.doc_id").alias("doc_ids")
    )


def packing_report(docs: DataFrame, size: int = 1024) -> DataFrame:
    """Where every piece of every document lies, with the CRC-32 of its ids."""
    pieces = tokenized_pieces(docs, size=size)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), size)
