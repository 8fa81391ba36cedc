"""Finding passages of evaluation benchmarks in training documents, and cutting them out."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carekpi.llm.batches import by_bytes, with_columns
from carekpi.llm.fm_index import FMIndex

SHARD_BYTES = 8 << 20
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_LOWER_TEXT = {c: c + 32 for c in range(65, 91)}

LEAKS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("leaked_items", T.ArrayType(T.StringType())),
    T.StructField("leaked_spans", T.ArrayType(T.ArrayType(T.IntegerType()))),
]


def words(text: str) -> list[bytes]:
    """Runs of letters and digits, A-Z in lower case; any sign beyond ASCII counts as a letter."""
    return text.encode("utf-8", "replace").translate(_LOWER).split()


class Phrases:
    """The windows of all benchmark items, as numbers of the words that occur in them."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.numbers: dict[bytes, int] = {}
        windows: dict[int, dict[tuple[int, ...], set[str]]] = {}
        for item, text in items:
            found = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)]
            size = min(window, len(found))
            for start in range(len(found) - size + 1 if size else 0):
                windows.setdefault(size, {}).setdefault(tuple(found[start : start + size]), set()).add(item)
        self.by_length = [(size, np.array(list(w), np.int64), [sorted(s) for s in w.values()]) for size, w in sorted(windows.items())]
        self.shortest = min(windows, default=0)


def shard_hits(texts: list[str], phrases: Phrases) -> tuple[np.ndarray, dict[int, set[str]], dict[int, np.ndarray]]:
    """Words of each text; for texts with hits, the items found and the numbers of the words hit.

    No occurrence can hold a word that no item has.  So only runs of known words, as long as the shortest window at
    least, are put into the shard's index.
    """
    split = [words(t) for t in texts]
    sizes = np.array([len(s) for s in split], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])  # a sign that is no word ends each text
    text = np.zeros(starts[-1], np.int32)
    for start, found in zip(starts, split, strict=False):
        text[start : start + len(found)] = np.fromiter(map(phrases.numbers.get, found, repeat(0)), np.int32, len(found))
    edges = np.flatnonzero(np.diff(np.concatenate([[0], text > 0, [0]]).astype(np.int8)))
    begin, end = edges[::2], edges[1::2]
    long = end - begin >= max(phrases.shortest, 1)
    begin, end = begin[long], end[long]
    if not len(begin) or not phrases.by_length:
        return sizes, {}, {}
    lengths = end - begin + 1  # with the 0 that follows each run
    offsets = np.cumsum(lengths) - lengths
    places = np.repeat(begin - offsets, lengths) + np.arange(lengths.sum())
    index = FMIndex(text[places])
    hit = np.zeros(len(text) + 1, np.int64)
    items: dict[int, set[str]] = {}
    for size, windows, owners in phrases.by_length:
        low, high = index.search(windows)
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        at = places[index.locate(rows)]
        np.add.at(hit, at, 1)
        np.add.at(hit, at + size, -1)
        of = np.searchsorted(starts, at, side="right") - 1
        pairs = np.unique(np.stack([of, np.repeat(np.arange(len(windows)), counts)]), axis=1)
        for doc, window in pairs.T.tolist():
            items.setdefault(doc, set()).update(owners[window])
    covered = np.cumsum(hit[:-1]) > 0
    return sizes, items, {d: np.flatnonzero(covered[starts[d] : starts[d + 1]]) for d in items}


def character_spans(text: str, hit: np.ndarray) -> list[list[int]]:
    """Start and end of each run of hit words in the text."""
    found = [m.span() for m in _WORD.finditer(text.translate(_LOWER_TEXT))]
    runs = np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1)
    return [[found[r[0]][0], found[r[-1]][1]] for r in runs]


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_benchmark_bytes: int = 64 << 20) -> DataFrame:
    """Add to each document what it shares with the benchmark.

    A window is ``window`` consecutive words of an item; an item with fewer words is one window.  New columns: n_words;
    n_hit, the words inside any occurrence of a window; leaked_items, the ids (as text, sorted) of the items found;
    leaked_spans, start and end in characters of each run of hit words.  Columns of these names are replaced.  A null
    text has no words.  Items with equal texts are all named.  An empty benchmark hits nothing.

    The benchmark is sent to every executor, so more than ``max_benchmark_bytes`` of it is refused: call this for
    parts of such a benchmark in turn.
    """
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string"), "text")
    if (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) > max_benchmark_bytes:
        raise ValueError(f"the benchmark has more than {max_benchmark_bytes} bytes")
    phrases = docs.sparkSession.sparkContext.broadcast(Phrases([tuple(r) for r in items.collect()], window))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", SHARD_BYTES):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            sizes, found, hit = shard_hits(texts, phrases.value)
            rows = range(batch.num_rows)
            values = [
                sizes.tolist(),
                [len(hit.get(i, ())) for i in rows],
                [sorted(found.get(i, ())) for i in rows],
                [character_spans(texts[i], hit[i]) if i in hit else [] for i in rows],
            ]
            types = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.list_(pa.int32()))]
            yield with_columns(batch, {f.name: pa.array(v, t) for f, v, t in zip(LEAKS, values, types, strict=True)})

    docs = docs.drop(*(f.name for f in LEAKS))
    return docs.mapInArrow(find, T.StructType([*docs.schema.fields, *LEAKS]))


def without_leaks(found: DataFrame) -> DataFrame:
    """The documents with the leaked passages cut out of their texts; other texts stay as they are."""
    kept = F.aggregate(
        "leaked_spans",
        F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda a, s: F.struct(F.concat(a["text"], F.substring(F.col("text"), a["at"] + 1, s[0] - a["at"])).alias("text"), s[1].alias("at")),
        lambda a: F.concat(a["text"], F.substring(F.col("text"), a["at"] + 1, F.length("text"))),
    )
    text = F.when(F.size("leaked_spans") > 0, kept).otherwise(F.col("text"))
    return found.withColumn("text", text).drop(*(f.name for f in LEAKS))


def leak_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words hit, items found and their digest, and whether anything was hit."""
    found = find_leaks(docs.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
