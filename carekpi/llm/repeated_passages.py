"""Exact removal of word passages that occur earlier in the corpus.

A window is a run of 20 words.  To find equal windows, consecutive windows of a document that share their minimiser
(the three-word run with the least hash) travel to the minimiser's bucket as one packed string, not one by one.  Equal
windows have equal minimisers, so they meet there, where sorting tells which came first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carekpi.llm.batches import by_bytes, with_columns

BATCH_BYTES = 2 << 20
RUN = 3  # words in a minimiser
PACKED = "bucket int, words binary, places binary"
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of values[start:end] for many ranges, from one pass of running sums (modulo 2**64)."""
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(values), _ODD)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((values + np.uint64(1)) * powers[:-1])])
    back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(values), _INVERSE)]))
    return mixed((sums[ends] - sums[starts]) * back[starts])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def pack_windows(doc_ids: list[int | None], hashes: list[int], texts: list[str], window: int, buckets: int) -> Iterator[tuple[int, bytes, bytes]]:
    """For each bucket the distinct packed strings of these texts, and which occurs where.

    Places are five rows of 64-bit integers: number of the string, 1 if the doc_id is missing, doc_id (or else the
    text's hash), the text's hash, first word.  Repeated strings, as copies in one batch have them, travel once.
    """
    rows = zip(doc_ids, hashes, texts, strict=True)
    split = [((d is None, h if d is None else d, h), w) for d, h, t in rows if len(w := t.encode("utf-8", "replace").split()) >= window]
    if not split:
        return
    line = b"\n".join(b" ".join(w) for _, w in split)
    signs = np.frombuffer(line, np.uint8)
    gaps = np.flatnonzero((signs == 32) | (signs == 10))
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(line))
    sizes = np.array([len(w) for _, w in split])
    doc = np.repeat(np.arange(len(split)), sizes)
    word = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    signed = range_hashes(signs.astype(np.uint64), starts, ends)
    runs = mixed(signed[:-2] + signed[1:-1] * np.uint64(3) + signed[2:] * np.uint64(5))
    least = sliding_least(runs, window - RUN + 1)
    inside = np.flatnonzero(doc[: len(least)] == doc[window - 1 :])  # windows within one document
    new = np.ones(len(inside), bool)
    new[1:] = (least[inside[1:]] != least[inside[:-1]]) | (np.diff(inside) > 1)
    first = inside[new]
    last = inside[np.append(np.flatnonzero(new)[1:] - 1, len(inside) - 1)] + window - 1
    bucket = (mixed(least[first]) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    strings = [line[a:b] for a, b in zip(starts[first[order]].tolist(), ends[last[order]].tolist(), strict=True)]
    ids = np.array([d for d, _ in split], np.int64).T[:, doc[first[order]]]
    words = word[first[order]]
    packer = zstandard.ZstdCompressor(level=1)
    cuts = [0, *(np.flatnonzero(np.diff(bucket[order])) + 1).tolist(), len(order)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        which = [numbers[s] for s in strings[a:b]]
        places = np.stack([np.array(which, np.int64), *ids[:, a:b], words[a:b]])
        yield int(bucket[order[a]]), packer.compress(b"\n".join(numbers)), packer.compress(places.tobytes())


def repeated_spans(packed: Iterator[tuple[bytes, bytes]], window: int) -> tuple[np.ndarray, ...]:
    """All runs of windows that have an equal one at an earlier place.

    For each: whether the doc_id is missing, doc_id, hash of the text, first word and word after the last.  Rows that
    repeat a doc_id can have windows at one and the same place, of which none is earlier.
    """
    reader = zstandard.ZstdDecompressor()
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    words, sizes, places, known = [], [], [], 0
    for text, place in packed:
        line = reader.decompress(text)
        words.append(np.fromiter(map(numbers.__getitem__, line.split()), np.int32))
        signs = np.frombuffer(line, np.uint8)
        breaks = signs[(signs == 32) | (signs == 10)] == 10
        sizes.append(np.diff(np.concatenate([[0], np.flatnonzero(breaks) + 1, [len(breaks) + 1]])))
        rows = np.frombuffer(reader.decompress(place), np.int64).reshape(5, -1).copy()
        rows[0] += known
        known += len(sizes[-1])
        places.append(rows)
    text, size, (string, missing, doc, row, word) = np.concatenate(words), np.concatenate(sizes), np.concatenate(places, axis=1)
    order = np.lexsort((row, word, doc, missing))
    string, missing, doc, row, word = (c[order] for c in (string, missing, doc, row, word))
    other = np.append(False, (doc[1:] != doc[:-1]) | (missing[1:] != missing[:-1]))
    place = (np.cumsum(other) << 32) + word  # grows with the doc_id, then with the word
    _, first = np.unique(string, return_index=True)  # each string's earliest place
    later = place > place[first[string]]
    spans = [(missing[later], doc[later], row[later], word[later], word[later] + size[string[later]])]
    new = np.append(True, (place[1:] != place[:-1]) | (row[1:] != row[:-1]))  # rows that are equal count once
    string, missing, doc, row, word, place = (c[new & ~later] for c in (string, missing, doc, row, word, place))
    n = size[string] - window + 1
    of = np.repeat(np.arange(len(string)), n)
    offset = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
    at = np.repeat((np.cumsum(size) - size)[string], n) + offset
    place = place[of] + offset
    hashes = range_hashes(mixed(text.astype(np.uint64)), at, at + window)
    order = np.argsort(hashes, kind="stable")
    equal = hashes[order[1:]] == hashes[order[:-1]]
    same = np.flatnonzero(equal)
    a, b = at[order[same]], at[order[same + 1]]
    repeated = np.zeros(len(at), bool)
    if all((text[a + i] == text[b + i]).all() for i in range(window)):
        groups = np.flatnonzero(np.append(True, ~equal)[: len(order)])
        if len(groups):
            earliest = np.minimum.reduceat(place[order], groups)
            repeated[order] = place[order] > np.repeat(earliest, np.diff(np.append(groups, len(order))))
    else:  # different windows with one hash: compare all of them word by word
        seen: dict[bytes, int] = {}
        keys = [text[start : start + window].tobytes() for start in at.tolist()]
        for key, here in zip(keys, place.tolist(), strict=True):
            seen[key] = min(here, seen.get(key, here))
        repeated = place > np.array([seen[key] for key in keys])
    hit = np.flatnonzero(repeated)
    if len(hit):
        cut = np.flatnonzero((np.diff(hit) > 1) | (np.diff(of[hit]) > 0))
        begin, end = hit[np.append(0, cut + 1)], hit[np.append(cut, len(hit) - 1)]
        here = of[begin]
        spans.append((missing[here], doc[here], row[here], word[here] + offset[begin], word[of[end]] + offset[end] + window))
    return tuple(np.concatenate(c) for c in zip(*spans, strict=True))


def find_repeats(docs: DataFrame, window: int = 20, buckets: int | None = None) -> DataFrame:
    """Spans of words (doc_id, text_hash, start, end) covered by windows whose words also start earlier.

    Earlier means in a document with a smaller doc_id, or before in the same one.  Documents without a doc_id come after
    all others, in the order of their texts' hashes.  Rows that repeat a doc_id count as one document; the hash tells
    whose text a span belongs to.  Spans may overlap.  ``buckets`` defaults to four for each shuffle partition.
    """
    buckets = buckets or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            rows = list(pack_windows(*(batch.column(c).to_pylist() for c in ("doc_id", "text_hash", "text")), window, buckets))
            if rows:
                types = (pa.int32(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["bucket", "words", "places"])

    def compare(rows: pa.Table) -> pa.Table:
        packed = ((w.as_py(), p.as_py()) for w, p in zip(rows.column("words"), rows.column("places"), strict=True))
        missing, doc, row, start, end = repeated_spans(packed, window)
        return pa.table({"doc_id": pa.array(doc, mask=missing == 1), "text_hash": row, "start": start, "end": end})

    packed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").where("text IS NOT NULL").mapInArrow(pack, PACKED)
    return packed.groupBy("bucket").applyInArrow(compare, "doc_id long, text_hash long, start long, end long")


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts earlier.

    Words are runs of anything but ASCII white space.  All windows are judged on the texts as they came in, so the first
    occurrence of a passage stays; rows that are equal, doc_id included, stay equal.  ``text`` becomes the kept words, joined by single spaces; n_words and n_removed are
    added (replacing columns of these names).  A null text has no words and becomes empty.
    """
    spans = find_repeats(docs, window).groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"))
    spans = spans.agg(F.collect_list(F.shiftleft("start", 32) + F.col("end")).alias("_spans"))
    docs = docs.drop("n_words", "n_removed")
    own = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_hash"))
    joined = docs.join(spans.hint("shuffle_hash"), own, "left").select(*docs.columns, "_spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            texts, total, removed = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist(), strict=True):
                words = (text or "").encode("utf-8", "replace").split()
                kept, at = [], 0
                for start, end in sorted((s >> 32, s & 0xFFFFFFFF) for s in spans or ()):
                    kept += words[at:start]
                    at = max(at, end)
                kept += words[at:]
                texts.append(b" ".join(kept))
                total.append(len(words))
                removed.append(len(words) - len(kept))
            batch = batch.drop_columns(["_spans"])
            columns = [pa.array(texts, pa.binary()).cast(pa.string()) if n == "text" else c for n, c in zip(batch.schema.names, batch.columns, strict=True)]
            batch = pa.RecordBatch.from_arrays(columns, names=batch.schema.names)
            yield with_columns(batch, {"n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    fields = [*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    return joined.mapInArrow(cut, T.StructType(fields))


def repeats_report(docs: DataFrame) -> DataFrame:
    """Per document: words, words removed, and the SHA-256 of what is kept."""
    return remove_repeats(docs.select("doc_id", "text")).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
