"""Language identification by prediction by partial matching.

For each language a tree of byte contexts (up to three bytes long) holds how often each byte followed.  A byte's
probability comes from the longest known context; a byte new to it costs an escape and is looked for in the next
shorter one, down to equal chances for all bytes (escape method C, without exclusions).  Counts are frozen after
training, so a byte's code length depends on its last three bytes only, and all of them fit in one table.  A text
belongs to the language that codes it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carekpi.llm.batches import by_bytes, with_columns

ORDER = 3
BATCH_BYTES = 2 << 20
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_BLANK = bytes(32 if b < 128 and not chr(b).isalpha() else b for b in range(256))  # other signs than letters


def training_bytes(text: str) -> bytes:
    """The text as the model sees it: lower case, ASCII signs and digits as spaces, after a space for context."""
    return b" " * ORDER + text.lower().encode("utf-8", "replace").translate(_BLANK)


def count_contexts(texts: Iterator[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of four bytes, as big-endian integers, and how often each occurs."""
    found, counts = np.empty(0, np.uint32), np.empty(0, np.int64)
    for text in texts:
        b = np.frombuffer(training_bytes(text), np.uint8).astype(np.uint32)
        runs, n = np.unique(b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:], return_counts=True)
        found, where = np.unique(np.concatenate([found, runs]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([counts, n]), len(found)).astype(np.int64)
    return found, counts


@dataclass
class Model:
    """Code lengths in bits: ``bits[rows[context], symbols[byte]]`` has one for each language."""

    languages: list[str]
    symbols: np.ndarray  # 256 bytes -> symbol; 0 stands for every byte never met
    rows: np.ndarray  # three symbols, as a number in base ``size`` -> row of the longest known context
    bits: np.ndarray  # row, symbol, language

    @property
    def size(self) -> int:
        return self.bits.shape[1]

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits for each text and language."""
        coded = [training_bytes(t) for t in texts]
        s = self.symbols[np.frombuffer(b"".join(coded), np.uint8)]
        context = (s[:-3] * self.size + s[1:-2]) * self.size + s[2:-1]
        bits = self.bits.reshape(-1, len(self.languages)).take(self.rows.take(context) * self.size + s[3:], axis=0)
        ends = np.cumsum([len(c) for c in coded])
        total = np.zeros((len(texts), len(self.languages)))
        for i, (start, end) in enumerate(zip([0, *ends[:-1]], ends - ORDER, strict=True)):
            total[i] = bits[start:end].sum(axis=0, dtype=np.float64)
        return total


def build_model(counted: dict[str, tuple[np.ndarray, np.ndarray]]) -> Model:
    """Put the context trees of all languages into one table of code lengths."""
    languages = sorted(counted)
    met = np.unique(np.concatenate([(runs[:, None] >> np.array([24, 16, 8, 0], np.uint32) & 255).ravel() for runs, _ in counted.values()]))
    symbols = np.zeros(256, np.int32)
    symbols[met] = np.arange(1, len(met) + 1)
    size = len(met) + 1
    by_order: list[dict[int, int]] = []  # context -> row, for contexts of 0, 1, 2, 3 symbols
    bits: list[np.ndarray] = []
    grams = {}
    for language, (runs, n) in counted.items():
        s = symbols[runs[:, None] >> np.array([24, 16, 8, 0], np.uint32) & 255].astype(np.int64)
        grams[language] = s, n
    for order in range(ORDER + 1):
        keys = {k: sum((s[:, ORDER - 1 - i] * size**i for i in range(order)), np.zeros(len(s), np.int64)) for k, (s, _) in grams.items()}
        contexts = np.unique(np.concatenate(list(keys.values())))
        chances = np.empty((len(contexts), size, len(languages)))
        if order:  # by default, those of the context without its first symbol
            shorter = np.array([by_order[-1][c] for c in (contexts % size ** (order - 1)).tolist()])
            chances[:] = bits[-1][shorter]
        else:
            chances[:] = 1 / 256
        for i, language in enumerate(languages):
            s, n = grams[language]
            counts = np.zeros((len(contexts), size))
            np.add.at(counts, (np.searchsorted(contexts, keys[language]), s[:, ORDER]), n)
            total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
            known = total[:, 0] > 0
            escaped = kinds / np.maximum(total + kinds, 1) * chances[:, :, i]
            chances[known, :, i] = np.where(counts > 0, counts / np.maximum(total + kinds, 1), escaped)[known]
        by_order.append({c: r for r, c in enumerate(contexts.tolist())})
        bits.append(chances)
    starts = np.cumsum([0, *[len(b) for b in bits]])
    rows = np.zeros(size**ORDER, np.int32)
    every = np.arange(size**ORDER)
    for order in range(1, ORDER + 1):
        known = np.full(size**order, -1, np.int32)
        known[list(by_order[order])] = np.fromiter(by_order[order].values(), np.int32) + starts[order]
        found = known[every % size**order]
        rows = np.where(found >= 0, found, rows)
    return Model(languages, symbols, rows, -np.log2(np.concatenate(bits)).astype(np.float32))


def train(labelled: DataFrame, sample: int = 400) -> Model | None:
    """Learn from up to ``sample`` texts of each language, those with the smallest hashes of their ids.

    ``labelled`` has doc_id, text and lang; rows without a text or a language teach nothing.  None if none is left.
    """
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    # Hashes are spread evenly, so the smallest of a language lie below a bound that its number of texts tells.  Only some
    # hundred rows of each language are ranked, however many there are.
    share = F.least(F.lit(1.0), (2 * sample + 100) / F.count("*"))
    bounds = F.broadcast(usable.groupBy("lang").agg(share.alias("share")))
    hashed = usable.select("doc_id", "lang", F.xxhash64("doc_id").alias("hash")).join(bounds, "lang").where(F.col("hash") / 2.0**63 <= 2 * F.col("share") - 1)
    ranked = hashed.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("hash", "doc_id")))
    chosen = ranked.where(F.col("rank") <= sample).select("doc_id")
    texts = usable.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text")

    def count(key: tuple, rows: pa.Table) -> pa.Table:
        runs, n = count_contexts(t.as_py() for t in rows.column("text"))
        return pa.table({"lang": pa.array([key[0].as_py()]), "runs": pa.array([runs.tobytes()]), "n": pa.array([n.tobytes()])})

    counted = texts.groupBy("lang").applyInArrow(count, "lang string, runs binary, n binary").collect()
    counts = {r.lang: (np.frombuffer(r.runs, np.uint32), np.frombuffer(r.n, np.int64)) for r in counted if r.runs}
    return build_model(counts) if counts else None


def predict_language(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add lang_pred and score to the documents; only ``text`` is looked at, and the whole of it.

    The score is the language's share of the total probability (0 to 1) given the code lengths.  A null text, one
    without any letter, and every text when there is no model, are ``und`` with score 0.  Of languages that tie, the
    first in alphabetical order wins.  Columns lang_pred and score that exist already are replaced.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast.value
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            languages, scores = [UNKNOWN] * batch.num_rows, [0.0] * batch.num_rows
            texts = batch.column("text").to_pylist()
            rows = [i for i, t in enumerate(texts) if model and t and _LETTER.search(t)]
            if rows:
                bits = model.code_lengths([texts[i] for i in rows])
                best = bits.argmin(axis=1)
                share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                for i, k, score in zip(rows, best.tolist(), share.tolist(), strict=True):
                    languages[i], scores[i] = model.languages[k], score
            yield with_columns(batch, {"lang_pred": pa.array(languages, pa.string()), "score": pa.array(scores, pa.float64())})

    docs = docs.drop("lang_pred", "score")
    fields = [*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return docs.mapInArrow(predict, T.StructType(fields))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, kept from training to measure accuracy."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the documents that are not held out and have a language, then predict it for all of them."""
    model = train(docs.where(~is_held_out()))
    predicted = predict_language(docs.select("doc_id", "text"), model)
    return predicted.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
