"""Token ids from the tokenizers library, each distinct piece of text encoded once.

Where a tokenizer drops white space, ids of texts are put together from the ids of their chunks.  Arrow does what has to
be done for every word: splitting, finding equal chunks and joining their ids.  Python sees only chunks that are new.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from carekpi.llm.word_pieces import PieceTable, byte_characters, drops_white_space, line_pieces, load_spec, special_tokens


@lru_cache(maxsize=2)
def library_tokenizer(content: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _piece_ids(content: str) -> Callable[[str], list[int]]:
    """Ids of one piece that is normalized and split off already: only the library's BPE model is left to run."""
    model, table = library_tokenizer(content).model, str.maketrans(dict(enumerate(byte_characters())))
    return lambda piece: [t.id for t in model.tokenize(piece.encode("utf-8", "replace").decode("latin-1").translate(table))]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _joined(offsets: pa.Array, values: pa.Array) -> pa.Array:
    """One value for each run of ``values`` between two offsets."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, values), pa.scalar(b"", values.type))


class ChunkIds:
    """Packed ids of texts, by way of the distinct chunks between their white space.

    The ids of the first ``limit`` chunks are kept for later calls, which with words are the frequent ones.
    """

    def __init__(self, content: str, limit: int = 300_000):
        self.library, self.piece_ids, self.limit = library_tokenizer(content), _piece_ids(content), limit
        self.special = "|".join(map(re.escape, special_tokens(load_spec(content))))
        self.chunks, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        parts = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        chunks = parts.flatten().dictionary_encode()
        places = pc.index_in(chunks.dictionary, value_set=self.chunks)
        known, ids = self.chunks, self.ids
        new = chunks.dictionary.filter(places.is_null())
        if len(new):
            places = pc.replace_with_mask(places, places.is_null(), pa.array(np.arange(len(known), len(known) + len(new)), pa.int32()))
            ids = pa.concat_arrays([ids, self._new_ids(new)])
            if len(known) < self.limit:
                self.chunks, self.ids = pa.concat_arrays([known, new])[: self.limit], ids[: self.limit]
        return _joined(parts.offsets, ids.take(places).take(chunks.indices))

    def _new_ids(self, chunks: pa.Array) -> pa.Array:
        """Ids of chunks, which are split into pieces all at once, as lines of one text."""
        lines = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(chunks)], pa.int32()), chunks), "\n")[0].as_py()
        pieces = pa.array(line_pieces(lines), pa.string()).dictionary_encode()
        values = pa.array([b"" if p == "\n" else _packed(self.piece_ids(p)) for p in pieces.dictionary.to_pylist()], pa.large_binary())
        ends = np.flatnonzero(pc.equal(pieces.indices, pc.index(pieces.dictionary, "\n").cast(pa.int32())))
        ids = _joined(pa.array([0, *ends, len(pieces)], pa.int32()), values.take(pieces.indices))
        if self.special and pc.any(marked := pc.match_substring_regex(chunks, self.special)).as_py():
            whole = self.library.encode_batch_fast(chunks.filter(marked).to_pylist(), add_special_tokens=False)
            ids = pc.replace_with_mask(ids, marked, pa.array([_packed(e.ids) for e in whole], pa.large_binary()))
        return ids


@lru_cache(maxsize=2)
def id_encoder(content: str) -> Callable[[pa.Array], pa.Array]:
    """A function from texts to their ids as packed little-endian unsigned 32-bit integers; a null text has none."""
    if drops_white_space(load_spec(content)):
        return ChunkIds(content)

    def encode(texts: pa.Array) -> pa.Array:
        whole = library_tokenizer(content).encode_batch_fast([t or "" for t in texts.to_pylist()], add_special_tokens=False)
        return pa.array([_packed(e.ids) for e in whole], pa.large_binary())

    return encode


@lru_cache(maxsize=2)
def length_encoder(content: str) -> Callable[[list[str]], list[int]]:
    """A function from texts to their numbers of tokens."""
    spec = load_spec(content)
    if not drops_white_space(spec):
        return lambda texts: [len(e) for e in library_tokenizer(content).encode_batch_fast(texts, add_special_tokens=False)]
    ids = _piece_ids(content)
    return PieceTable(lambda pieces: [len(ids(p)) for p in pieces], sum, dict.fromkeys(special_tokens(spec), 1)).values
