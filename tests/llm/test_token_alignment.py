"""Aligned tokens against a comparison of every token of one kind with every token of the other."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carekpi.llm.token_alignment import Aligner, alignment_report, gallop, link_counts

# Made up for the tests: special tokens, signs that either tokenizer changes, a long text, repeated rows and missing ids.
ROWS = [
    (0, None), (1, ""), (2, "The unbelievable  cat's <|endoftext|> hat\n\nisn't 1234 !!!"), (3, "a▁b"), (4, "漢字 한국 ½Ⅷ é"),
    (5, "unbelievable " * 1_500), (6, " "), (7, "The cat"), (7, "The cat"), (None, "The hat <s> </s>"), (8, "\x00 <0x41>"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in ROWS], "doc_id long, text string, pairs int").repartition(3)


@pytest.fixture(scope="module")
def expected():
    """For each row: the groups, and the links as (A id, B id) with their numbers."""
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    library.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    found = []
    for _, text in ROWS:
        whole = f" {text}".encode()
        coded = library.encode(f" {text}", add_special_tokens=False)
        ids = model.encode(text or "")
        pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i in ids for p in [model.id_to_piece(i)]]
        if not text or b"".join(pieces) != whole:
            found.append(("", Counter()))
            continue
        single = [len(library.decode([i]).encode()) if "�" not in library.decode([i]) else None for i in coded.ids]
        if None in single:  # part of a character: as many bytes as signs in the vocabulary
            single = [len(library.id_to_token(i)) for i in coded.ids]
        a, b = np.cumsum([0, *single]).tolist(), np.cumsum([0, *map(len, pieces)]).tolist()
        both = sorted(set(a[1:]) & set(b[1:]))
        sides = lambda ends, tokens, lo, hi: ",".join(str(t) for t, e in zip(tokens, ends[1:], strict=True) if lo < e <= hi)
        groups = ";".join(f"{sides(a, coded.ids, lo, hi)}|{sides(b, ids, lo, hi)}" for lo, hi in zip([0, *both], both, strict=False))
        links, j = Counter(), 0
        for i, x in enumerate(coded.ids):
            while b[j + 1] <= a[i]:
                j += 1
            k = j
            while k < len(ids) and b[k] < a[i + 1]:
                links[x, ids[k]] += 1
                k += 1
        found.append((groups, links))
    return found


def test_groups(docs, expected):
    found = sorted((r.doc_id or -1, r.groups) for r in Aligner().groups(docs).collect())
    assert found == sorted((i or -1, groups) for (i, _), (groups, _) in zip(ROWS, expected, strict=True))
    assert sum(bool(groups) for _, groups in found) >= 7


def test_report_and_counts(spark, docs, expected, tmp_path):
    number = Counter(pair for _, links in expected for pair in links)
    highest = {a: max(n for (x, _), n in number.items() if x == a) for a, _ in number}
    rows = []
    for (doc_id, _), (groups, links) in zip(ROWS, expected, strict=True):
        parts = [g.split("|") for g in groups.split(";")] if groups else []
        n_a, n_b = (sum(len(p[k].split(",")) for p in parts) for k in (0, 1))
        best = sum(n for pair, n in links.items() if number[pair] == highest[pair[0]])
        total = sum(n * number[pair] for pair, n in links.items())
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        rows.append((doc_id, n_a, n_b, len(parts), links.total(), best, total, digest))
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, alignment_report(docs).collect()), key=key) == sorted(rows, key=key)
    Aligner().store(docs, f"{tmp_path}/links")
    counted = {(r.id_a, r.id_b): r.n_docs for r in link_counts(spark.read.parquet(f"{tmp_path}/links")).collect()}
    assert counted == number


def test_empty_table(docs):
    assert alignment_report(docs.where("doc_id > 99")).isEmpty()
    assert [tuple(r) for r in alignment_report(docs.where("doc_id = 0")).collect()] == [(0, 0, 0, 0, 0, 0, 0, "")]


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(1, 200), max_size=40), st.sets(st.integers(1, 200), max_size=40))
def test_gallop_equals_binary_search(few, many):
    few, many = sorted(few | {201}), sorted(many | {201})
    assert gallop(few, many) == np.searchsorted(many, few).tolist()
