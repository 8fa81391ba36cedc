"""How the tokens of two tokenizers lie over each other in the same text.

Both tokenizers cut a text's bytes into tokens.  The ends of the fewer tokens are looked up in the ends of the others by
galloping: in steps that double from the last place on, then by halving.  Ends that both have cut the text into groups;
the places found for two ends in a row tell which of the other tokens one token overlaps.  The links of tokens counted
over a whole corpus show which token of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carekpi.llm.batches import by_bytes
from carekpi.llm.byte_tokens import byte_encoder, token_bytes
from carekpi.llm.word_pieces import load_spec, read_tokenizer, tokenizer_path
from carekpi.session import scratch_path

BATCH_BYTES = 1 << 20
BLOCK_BYTES = 16 << 20
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


@dataclass
class Vocabulary:
    """A tokenizer: a function from texts to ids, and the bytes of every id."""

    encode: Callable[[list[str]], list[np.ndarray]]
    tokens: list[bytes]

    def __post_init__(self) -> None:
        self.sizes = np.array([len(t) for t in self.tokens])

    def spell(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def byte_vocabulary(content: str) -> Vocabulary:
    """A byte-level file of the tokenizers library; a text is encoded after a space, special tokens are plain text."""
    known, encode = token_bytes(load_spec(content)), byte_encoder(content, special=False)
    return Vocabulary(lambda texts: [encode(f" {t}") for t in texts], [known.get(i, b"") for i in range(max(known) + 1)])


@lru_cache(maxsize=2)
def piece_vocabulary(content: bytes) -> Vocabulary:
    """A sentencepiece model, which puts a space before a text itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = [(model.is_byte(i), model.id_to_piece(i)) for i in range(model.get_piece_size())]
    tokens = [bytes([int(p[1:-1], 16)]) if is_byte else p.replace("▁", " ").encode() for is_byte, p in pieces]
    return Vocabulary(lambda texts: [np.array(ids, np.uint32) for ids in model.encode(texts, num_threads=1)], tokens)


def gallop(few: list[int], many: list[int]) -> list[int]:
    """For each of the rising ``few``, the place of the first of the rising ``many`` that is not less.

    The last of both is the same.
    """
    places, at = [], 0
    for value in few:
        step = 1
        while many[at] < value:
            if many[min(at + step, len(many) - 1)] >= value:
                at = bisect_left(many, value, at + 1, min(at + step, len(many) - 1))
            else:
                at, step = at + step, step * 2
        places.append(at)
    return places


def overlaps(few: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For tokens that end at ``few``: the first and the last they overlap of those that end at ``many``.

    The third result tells whether a token ends where one of the others does.
    """
    last = np.array(gallop(few.tolist(), many.tolist()), np.int64)
    shared = many[last] == few
    return np.append(0, (last + shared)[:-1]), last, shared


def describe(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> bytes:
    """The groups as text, ``a1,a2|b1;a3|b2,b3``, from the ids of both sides and the group each token belongs to."""
    n = group_a[-1] + 1
    before_b = np.searchsorted(group_a, np.arange(n), "right")  # A tokens up to each group
    before_a = np.searchsorted(group_b, np.arange(n), "left")
    ids, signs = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    at_a, at_b = np.arange(len(a)) + before_a[group_a], np.arange(len(b)) + before_b[group_b]
    ids[at_a], ids[at_b] = a, b
    signs[at_a[np.append(np.diff(group_a) > 0, True)]] = ord("|")
    signs[at_b[np.append(np.diff(group_b) > 0, True)]] = ord(";")
    digits = len(str(ids.max()))
    text = np.zeros((len(ids), digits + 1), np.uint8)
    for k in range(digits):
        power = 10 ** (digits - 1 - k)
        text[:, k] = np.where((ids >= power) | (power == 1), ids // power % 10 + ord("0"), 0)
    text[:-1, digits] = signs[:-1]
    return text[text > 0].tobytes()


@dataclass
class Alignment:
    """The aligned tokens of one text; ``pairs`` are the distinct links as A id * 2**32 + B id, ``times`` how often each occurs."""

    n_a: int
    n_b: int
    n_groups: int
    groups: bytes
    pairs: np.ndarray
    times: np.ndarray


NOTHING = Alignment(0, 0, 0, b"", *[np.empty(0, np.int64)] * 2)


def align(text: str, ids_a: np.ndarray, ids_b: np.ndarray, a: Vocabulary, b: Vocabulary) -> Alignment:
    """Align a text's tokens; there is nothing to align where one of the tokenizers does not give back the text unchanged."""
    whole = b" " + text.encode("utf-8", "replace")
    if a.spell(ids_a) != whole or b.spell(ids_b) != whole:
        return NOTHING
    sides = [(ids_a.astype(np.int64), a.sizes[ids_a].cumsum()), (ids_b.astype(np.int64), b.sizes[ids_b].cumsum())]
    swapped = len(ids_b) < len(ids_a)
    (few, ends), (many, other_ends) = sides[::-1] if swapped else sides
    first, last, shared = overlaps(ends, other_ends)
    n = last - first + 1
    one = np.repeat(few, n)
    other = many[np.arange(len(one)) + np.repeat(first - n.cumsum() + n, n)]
    pairs, times = np.unique((other << 32 | one) if swapped else (one << 32 | other), return_counts=True)
    numbers = shared.cumsum() - shared, np.searchsorted(last[shared], np.arange(len(many)))
    groups = describe(*[ids for ids, _ in sides], *(numbers[::-1] if swapped else numbers))
    return Alignment(len(ids_a), len(ids_b), int(shared.sum()), groups, pairs, times)


def align_all(batches: Iterator[pa.RecordBatch], a: Vocabulary, b: Vocabulary) -> Iterator[Alignment]:
    """The alignment of every text in column ``text``; null and empty ones have no tokens."""
    for batch in by_bytes(batches, "text", BATCH_BYTES):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        for text, ids_a, ids_b in zip(texts, a.encode(texts), b.encode(texts), strict=True):
            yield align(text, ids_a, ids_b, a, b) if text else NOTHING


class Aligner:
    """Aligns the tokens of a byte-level file of the tokenizers library (A) with those of a sentencepiece model (B).

    By default the files are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in TOKENIZER_DIR.  Texts are taken whole,
    with a space before them; strings of special tokens are plain text.
    """

    def __init__(self, file_a: str | None = None, file_b: str | None = None):
        self.content_a = read_tokenizer(tokenizer_path(file_a, "byte_bpe_50k.json"))
        with open(tokenizer_path(file_b, "piece_bpe_32k.model"), "rb") as file:
            self.content_b = file.read()

    def vocabularies(self) -> tuple[Vocabulary, Vocabulary]:
        return byte_vocabulary(self.content_a), piece_vocabulary(self.content_b)

    def groups(self, docs: DataFrame) -> DataFrame:
        """doc_id and ``groups``: the ids of tokens between common ends, as in ``a1,a2|b1;a3|b2,b3``; empty without tokens."""

        def describe_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in by_bytes(batches, "text", BATCH_BYTES):
                groups = [x.groups.decode() for x in align_all(iter([batch]), *self.vocabularies())]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(groups, pa.string())], names=["doc_id", "groups"])

        return docs.select("doc_id", "text").mapInArrow(describe_texts, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, groups string")

    def store(self, docs: DataFrame, path: str) -> None:
        """Align all texts and write a table of blocks to ``path``, each with the links of some megabytes of text.

        ``pairs`` lists a block's distinct links and ``docs`` in how many of its documents each occurs; ``links`` packs,
        for every document, which it has and how often.
        """

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part, packer = TaskContext.get().partitionId(), zstandard.ZstdCompressor(level=1)
            for number, batch in enumerate(by_bytes(batches, "text", BLOCK_BYTES)):
                counts, digests, found = [], [], []
                for x in align_all(iter([batch]), *self.vocabularies()):
                    counts.append((x.n_a, x.n_b, x.n_groups, int(x.times.sum())))
                    digests.append(hashlib.sha256(x.groups).hexdigest() if x.groups else "")
                    found.append((x.pairs, x.times))
                pairs, place = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
                links = np.concatenate([[len(p) for p, _ in found], place, np.concatenate([t for _, t in found])])
                row = {
                    "block": pa.array([part << 32 | number], pa.int64()),
                    "doc_ids": pa.ListArray.from_arrays([0, len(found)], batch.column("doc_id")),
                    **{name: pa.array([list(c)], pa.list_(pa.int64())) for name, c in zip(COUNTS, zip(*counts, strict=True), strict=True)},
                    "pairs": pa.array([pairs], pa.list_(pa.int64())),
                    "docs": pa.array([np.bincount(place, minlength=len(pairs))], pa.list_(pa.int64())),
                    "digests": pa.array([digests], pa.list_(pa.string())),
                    "links": pa.array([packer.compress(links.astype("<u4").tobytes())], pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(row)

        kind = docs.schema["doc_id"].dataType.simpleString()
        numbers = ", ".join(f"{c} array<long>" for c in (*COUNTS, "pairs", "docs"))
        schema = f"block long, doc_ids array<{kind}>, {numbers}, digests array<string>, links binary"
        docs.select("doc_id", "text").mapInArrow(blocks, schema).write.parquet(path)


def link_counts(stored: DataFrame) -> DataFrame:
    """Every pair of linked ids (id_a, id_b, and both as ``pair``) with the number of documents that hold it.

    ``is_best`` marks the pairs that no other of the same A id exceeds.  ``stored`` is a table that :meth:`Aligner.store`
    wrote; its blocks have counted their documents already, so a pair found everywhere is one row for each block.
    """
    held = stored.select(F.explode(F.arrays_zip("pairs", "docs")).alias("x"))
    counted = held.groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.docs").alias("n_docs"))
    ids = {"id_a": F.shiftright("pair", 32).cast("int"), "id_b": F.col("pair").bitwiseAND((1 << 32) - 1).cast("int")}
    best = F.max("n_docs").over(Window.partitionBy("id_a"))  # at most one row for each token of the other vocabulary
    return counted.withColumns(ids).withColumn("is_best", F.col("n_docs") == best)


def alignment_report(docs: DataFrame, aligner: Aligner | None = None) -> DataFrame:
    """Per document: its tokens, groups and links, and how common its links are in all documents.

    n_best counts the links that are the most common one of their A id, count_sum adds up the number of documents of
    every link, groups_sha256 is the digest of the groups as text.  A text that is null, empty or not given back
    unchanged by both tokenizers has zeros and an empty digest.  Rows that repeat a doc_id count as documents of their own.
    """
    path = scratch_path(docs.sparkSession, "token_links")
    (aligner or Aligner()).store(docs, path)
    stored = docs.sparkSession.read.parquet(path)
    asked = stored.select("block", F.posexplode("pairs").alias("place", "pair"))
    known = asked.join(link_counts(stored).select("pair", "n_docs", "is_best"), "pair")
    answers = known.groupBy("block").agg(F.collect_list(F.struct("place", "n_docs", "is_best")).alias("answers"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor()
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, *counts, digests, links, answers = (batch.column(i)[row] for i in range(batch.num_columns))
                links = np.frombuffer(reader.decompress(links.as_py()), "<u4").astype(np.int64)
                sizes, (place, times) = links[: len(doc_ids)], links[len(doc_ids) :].reshape(2, -1)
                ends = np.append(0, sizes.cumsum())
                found = []
                for name in ("is_best", "n_docs"):
                    value = np.zeros(len(answers.values) if answers.is_valid else 0, np.int64)
                    if len(value):
                        value[answers.values.field("place").to_numpy()] = answers.values.field(name).to_numpy(zero_copy_only=False)
                    found.append(pa.array(np.diff(np.append(0, (times * value[place]).cumsum())[ends])))
                columns = [doc_ids.values, *[c.values for c in counts], *found, digests.values]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {', '.join(f'{n} long' for n in names[1:-1])}, groups_sha256 string"
    joined = stored.join(answers, "block", "left").select("doc_ids", *COUNTS, "digests", "links", "answers")
    return joined.mapInArrow(add_up, schema)
