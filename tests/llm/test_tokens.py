"""Encoders against the tokenizers library, and round trips through the token store."""

from __future__ import annotations

import hashlib
import os
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from carekpi.llm.bpe import bpe_decode, bpe_encode, bpe_round_trip
from carekpi.llm.library_tokens import ChunkIds
from carekpi.llm.token_counts import count_tokens, token_count
from carekpi.llm.token_store import read_document, read_token_store, store_digests, write_token_store

# Made up for the tests: contractions, special tokens, composed and decomposed letters, odd white space.
TEXTS = [
    None, "", "   ", "The cat's hat isn't 1234 !!!", "<|endoftext|>a<|startoftext|> b", "ΟΔΟΣ e\u0301 \u00e9 İstanbul",
    "a\x1cb \x85c\xa0d", "漢字 한국 ½Ⅷ", "x" * 5000, "word " * 30_000, "The cat's hat isn't 1234 !!!",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "mine", 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string, n_tokens int").repartition(3)


def test_ids_and_decoded_text_equal_the_librarys(docs, library):
    found = {r.doc_id: r for r in bpe_decode(bpe_encode(docs)).collect()}
    digests = {r.doc_id: r for r in bpe_round_trip(docs).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)
        assert digests[i].n_tokens == len(ids) and digests[i].ids_sha256 == hashlib.sha256(found[i].ids).hexdigest()


def test_counts(docs, library):
    for r in count_tokens(docs).collect():
        text = TEXTS[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 2048)


def test_counts_of_other_tokenizers(docs):
    import sentencepiece

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    counted = docs.select("doc_id", token_count(docs.text, f"{folder}/byte_bpe_50k.json").alias("a"), token_count(docs.text, f"{folder}/piece_bpe_32k.model").alias("b"))
    for r in counted.collect():
        text = TEXTS[r.doc_id] or ""
        assert (r.a, r.b) == (len(plain.encode(text, add_special_tokens=False)), len(pieces.encode(text)))


def test_store_round_trip(spark, docs, library):
    path = tempfile.mkdtemp(prefix="tokens-") + "/store"
    write_token_store(docs, path, parts=3)
    found = {r.doc_id: r for r in read_token_store(spark, path).collect()}
    digests = {r.doc_id: r for r in store_digests(spark, path).collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids and found[i].start == start
        assert digests[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert read_document(spark, path, 3).tolist() == np.frombuffer(found[3].ids, "<u4").tolist()
    assert read_document(spark, path, 99) is None


def test_ids_of_texts_are_put_together_without_a_step_for_each_word(library):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encode = ChunkIds(file.read(), limit=20)
    seen = []
    work_out = encode.piece_ids
    encode.piece_ids = lambda piece: seen.append(piece) or work_out(piece)
    for texts in (TEXTS, TEXTS[::-1], ["<|endoftext|>", "a\u3000b <|EndOfText|>", "I'll, i'LL"]):
        found = encode(pa.array(texts, pa.string())).to_pylist()
        assert [np.frombuffer(v, "<u4").tolist() for v in found] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert len(encode.chunks) == len(encode.ids) == 20 and len(seen) < 100  # of 30,000 words


def test_empty_table(spark, docs):
    none = docs.where("doc_id < 0")
    path = tempfile.mkdtemp(prefix="tokens-") + "/store"
    write_token_store(none, path)
    assert bpe_round_trip(none).isEmpty() and count_tokens(none).isEmpty() and read_token_store(spark, path).isEmpty()
