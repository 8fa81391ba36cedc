"""Exact BPE encoding in linear time, and decoding from an offset table.

A plain BPE encoder merges the best-ranked pair again and again.  The same tokens come out of a left-to-right scan:
an Aho-Corasick automaton gives the tokens that start at each position, the longest is tried first, and it stays if
it is compatible with the token before it, that is, if merging the two tokens' joined text gives the same two tokens.
Otherwise the scan takes the next shorter token or goes back by one.  Compatibility is a table that fills as pairs
are met.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carekpi.llm.batches import by_bytes, with_columns
from carekpi.llm.word_pieces import PieceTable, byte_characters, drops_white_space, load_spec, read_tokenizer, special_tokens, tokenizer_path

END = "\x00"  # stands for the end-of-word suffix; no mapped byte is this character
BATCH_BYTES = 2 << 20


class Encoder:
    """Token ids of single pieces by backtracking."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable, suffix: str):
        self.made: dict[str, tuple[str, str, int]] = {}  # the merge that makes a token, and its rank
        for rank, merge in enumerate(merges):
            left, right = (self._marked(t, suffix) for t in (merge.split(" ") if isinstance(merge, str) else merge))
            if self.made.setdefault(left + right, (left, right, rank))[2] != rank:
                raise ValueError(f"two merges make the token {left + right!r}")
        marked = {self._marked(t, suffix): i for t, i in vocabulary.items()}
        self.ids = {t: i for t, i in marked.items() if t in self.made or len(t.removesuffix(END)) == 1}
        self.shorter = {t: next((t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ids), None) for t in self.ids}
        self.automaton = ahocorasick.Automaton()
        for token in self.ids:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.compatible: dict[tuple[str, str], bool] = {}
        self.table = str.maketrans(dict(enumerate(byte_characters())))

    @staticmethod
    def _marked(token: str, suffix: str) -> str:
        return token.removesuffix(suffix) + END if suffix and token.endswith(suffix) else token

    def _check(self, left: str, right: str) -> bool:
        """Whether no merge joins the two tokens' text across their border.

        Undo the tokens' own merges from the last to the first.  At each state, a merge across the border that
        ranks before the merge just undone would have been made instead of it; of equal ranks, the left one goes
        first.
        """
        limit = float("inf")
        while True:
            across = self.made.get(left + right)
            if across and across[:2] == (left, right) and across[2] < limit:
                return False
            a, b = self.made.get(left), self.made.get(right)
            if a and (not b or a[2] > b[2]):
                left, limit = a[1], a[2]
            elif b:
                right, limit = b[0], b[2] + 1
            else:
                return True

    def fits(self, left: str, right: str) -> bool:
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) > 500_000:
                self.compatible.clear()
            known = self.compatible[left, right] = self._check(left, right)
        return known

    def tokens(self, piece: str) -> list[int]:
        """Ids of one piece, whose end takes the end-of-word suffix."""
        text = piece.encode("utf-8", "replace").decode("latin-1").translate(self.table) + END
        if text in self.ids:
            return [self.ids[text]]
        size, longest = len(text), self.automaton.iter_long
        found: list[str] = []
        dead = {size - 1}  # positions from which no encoding reaches the end; the suffix is no token by itself
        at, token = 0, next(longest(text))[1]
        while at < size:
            end = at + len(token)
            if end not in dead and (not found or self.fits(found[-1], token)):
                found.append(token)
                at = end
                if at < size:
                    token = next(longest(text, at))[1]
                continue
            token = self.shorter[token]
            while token is None:
                if not found:
                    raise ValueError("the vocabulary lacks single bytes of the text")
                dead.add(at)
                token = found.pop()
                at -= len(token)
                token = self.shorter[token]
        return [self.ids[t] for t in found]

    def packed(self, pieces: list[str]) -> list[bytes]:
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in map(self.tokens, pieces)]


class Decoder:
    """Text of token ids: every token's bytes lie in one array, found by an offset table."""

    def __init__(self, vocabulary: dict[int, str], separator: str = " "):
        # The separator goes before each token and is cut off at the start.
        texts = [(separator + vocabulary[i]).encode() if i in vocabulary else b"" for i in range(max(vocabulary) + 1)]
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int32)
        self.skip = len(separator.encode())

    def decode(self, ids: np.ndarray) -> bytes:
        parts = []
        for block in np.array_split(ids, len(ids) // 500_000 + 1):
            starts = self.offsets[block]
            lengths = self.offsets[block + 1] - starts
            ends = np.cumsum(lengths)
            if len(ends):
                parts.append(self.bytes[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1], dtype=np.int32)].tobytes())
        return b"".join(parts)[self.skip :]


@lru_cache(maxsize=2)
def _encoder(content: str) -> PieceTable:
    spec = load_spec(content)
    if spec["model"]["type"] != "BPE" or not drops_white_space(spec):
        raise ValueError("this encoder needs a lower-casing BPE tokenizer file that drops white space")
    encoder = Encoder(spec["model"]["vocab"], spec["model"]["merges"], spec["model"]["end_of_word_suffix"] or "")
    special = {t: np.array([i], "<u4").tobytes() for t, i in special_tokens(spec).items()}
    return PieceTable(encoder.packed, b"".join, special)


@lru_cache(maxsize=2)
def _decoder(content: str) -> Decoder:
    spec = load_spec(content)
    if spec["decoder"] is not None:
        raise ValueError("tokenizer files with a decoder of their own are not supported")
    return Decoder({i: t for t, i in [*spec["model"]["vocab"].items(), *special_tokens(spec).items()]})


def bpe_encode(docs: DataFrame, tokenizer: str | None = None, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each whole text, as little-endian unsigned 32-bit integers in one binary value.

    ``tokenizer`` is the path of a BPE tokenizer file (default: ``word_bpe_49k.json`` in TOKENIZER_DIR).  Special
    strings inside a text become their special tokens.  A null or empty text has no ids (an empty value).  All other
    columns stay; one named ``ids`` already is replaced.
    """
    content = read_tokenizer(tokenizer_path(tokenizer, "word_bpe_49k.json"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _encoder(content)
        for batch in by_bytes(batches, text, BATCH_BYTES):
            values = table.values([t or "" for t in batch.column(text).to_pylist()])
            yield with_columns(batch, {ids: pa.array(values, pa.binary())})

    docs = docs.drop(ids)
    return docs.mapInArrow(encode, T.StructType([*docs.schema.fields, T.StructField(ids, T.BinaryType())]))


def bpe_decode(encoded: DataFrame, tokenizer: str | None = None, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the text of packed token ids: the tokens as the vocabulary writes them, joined by single spaces.

    No ids, or null, give an empty text.  All other columns stay; one named ``decoded`` already is replaced.
    """
    content = read_tokenizer(tokenizer_path(tokenizer, "word_bpe_49k.json"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _decoder(content)
        for batch in by_bytes(batches, ids, BATCH_BYTES):
            texts = [table.decode(np.frombuffer(v or b"", "<u4").astype(np.int64)) for v in batch.column(ids).to_pylist()]
            yield with_columns(batch, {decoded: pa.array(texts, pa.binary()).cast(pa.string())})

    encoded = encoded.drop(decoded)
    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField(decoded, T.StringType())]))


def bpe_round_trip(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Per document: number of tokens and the SHA-256 of its ids and of its decoded text."""
    both = bpe_decode(bpe_encode(docs.select("doc_id", "text"), tokenizer).drop("text"), tokenizer)
    return both.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
