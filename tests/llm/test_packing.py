"""Packing into sequences: whole documents come back, nothing overlaps, and little space is lost."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from carekpi.llm.byte_tokens import byte_encoder
from carekpi.llm.packing import best_fit, cut_points, pack_pieces, packed_sequences, packing_report, tokenized_pieces
from carekpi.llm.word_pieces import read_tokenizer

SIZE = 64
# Made up for the tests: special tokens, odd white space, a very long text, repeated rows and missing ids.
ROWS = [
    (0, None), (1, ""), (2, "a <|endoftext|> b\n <|endoftext|>"), (3, "word " * 40_000), (4, "x  y  \t z"),
    (5, "same text, twice"), (5, "same text, twice"), (None, "no id"), (None, "漢字 한국"),
    *[(100 + i, "lorem ipsum " * (i % 30)) for i in range(300)],
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "mine", 1) for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, offset string, length int").repartition(3)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_librarys(library):
    content = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [t or "" for _, t in ROWS[:10]] + [" " * 300_000 + "a"]
    for special in (True, False):
        library.encode_special_tokens = not special
        for text in texts:
            assert byte_encoder(content, special)(text).tolist() == library.encode(text, add_special_tokens=False).ids
    library.encode_special_tokens = False


def test_sequences_hold_every_document_once(docs, library):
    packed = pack_pieces(tokenized_pieces(docs, size=SIZE), SIZE).collect()
    whole, full = {}, {}
    for r in packed:
        assert r.length == len(r.ids) // 4 <= SIZE and (r.piece == 0 or r.length == SIZE)
        full.setdefault(r.sequence_id, []).append((r.offset, r.length))
        whole.setdefault(r.doc_id, []).append((r.start, r.ids))
    for places in full.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= SIZE
    for doc_id, text in ROWS:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        if doc_id in (5, None):
            assert len(whole[doc_id]) == 2
        else:
            assert b"".join(i for _, i in sorted(whole[doc_id])) == ids
    assert len(full) <= 1.02 * sum(r.length for r in packed) / SIZE + 1


def test_sequences_in_one_piece(docs):
    packed = pack_pieces(tokenized_pieces(docs, size=SIZE), SIZE)
    rows = packed_sequences(packed).collect()
    assert sum(len(r.ids) for r in rows) == 4 * sum(r.length for r in packed.collect())
    assert max(len(r.ids) for r in rows) == 4 * SIZE and sum(len(r.doc_ids) for r in rows) == packed.count()


def test_report(docs):
    rows = packing_report(docs, SIZE).where("doc_id = 0").collect()
    assert [(r.piece, r.start, r.length, r.ids_crc32) for r in rows] == [(0, 0, 1, zlib.crc32(np.array([2], "<u4").tobytes()))]
    assert packing_report(docs.where("doc_id < 0")).isEmpty()


def test_best_fit_against_a_plain_search():
    rng = random.Random(1)
    for space in (1, 3, 50):
        lengths = [rng.randint(1, 20) for _ in range(400)]
        rooms, expected = [], []  # open sequences as [room, number]
        made = 0
        for length in lengths:
            fitting = [r for r in rooms if r[0] >= length]
            room = min(r[0] for r in fitting) if fitting else 20
            if fitting:
                rooms.remove(next(r for r in reversed(rooms) if r[0] == room))
            else:
                made += 1
            expected.append((room, made))
            if room > length:
                rooms.append([room - length, 0])
                if len(rooms) > space:
                    fullest = min(r[0] for r in rooms)
                    rooms.remove(next(r for r in reversed(rooms) if r[0] == fullest))
        placed = list(best_fit(lengths, 20, space))
        assert [20 - offset for _, offset in placed] == [room for room, _ in expected]
        assert max(s for s, _ in placed) + 1 == made


def test_cut_points():
    assert [cut_points(n, 4) for n in (1, 4, 5, 8, 10)] == [[0], [0], [0, 1], [0, 4], [0, 2, 6]]
