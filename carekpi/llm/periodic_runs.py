"""Stretches of text that repeat themselves: the same word, phrase or list of words again and again.

A run is a stretch of words in which words ``period`` apart are equal, at least twice as long as its period, and as long
as it can be.  Every run holds a Lyndon word of the length of its period (one that is smaller than all its own endings)
which is the longest to start at its place, either for an order of the words or for the opposite one.  The first phase of
Baier's suffix sorter gives the length of the longest Lyndon word at every place in linear time.  Each is then extended
to both sides while words one period apart are equal.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carekpi.llm.batches import by_bytes, with_columns

BATCH_BYTES = 2 << 20
RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))
_ARROW_RUNS = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))


def lyndon_lengths(letters: Sequence[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    Places are kept in groups that start with the same word.  The highest group is settled first: each of its places is
    taken out of a linked list, and the place left of it, which belongs to a lower group, is now known to be followed by
    the group's word.  Places followed by it equally often leave their group for a longer one, directly above.
    """
    n = len(letters)
    first: defaultdict[int, list[int]] = defaultdict(list)
    for place, letter in enumerate(letters):
        first[letter].append(place)
    members = [first[letter] for letter in sorted(first)]
    group = [0] * n
    for number, places in enumerate(members):
        for place in places:
            group[place] = number
    size = [1] * len(members)
    lower, higher = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    before, after = [*range(-1, n)], [*range(1, n + 1), 0]  # the last entry stands for both ends
    found = [0] * n
    now = len(members) - 1
    while now >= 0:
        length, last = size[now], -1
        followed: list[list[int]] = []  # place, how often the group's word follows it
        for place in members[now]:
            if group[place] != now:
                continue
            found[place] = length
            left, right = before[place], after[place]
            after[left], before[right] = right, left
            if left >= 0:
                if left == last:
                    followed[-1][1] += 1
                else:
                    followed.append([left, 1])
                    last = left
        moved: defaultdict[tuple[int, int], list[int]] = defaultdict(list)
        for place, times in followed:
            moved[-times, group[place]].append(place)
        for (times, old), places in sorted(moved.items()) if len(moved) > 1 else moved.items():
            new, above = len(members), higher[old]
            members.append(places)
            size.append(size[old] - times * length)
            lower.append(old)
            higher.append(above)
            higher[old] = lower[above] = new
            for place in places:
                group[place] = new
        now = lower[now]
    return found


def common_start(words: bytes, a: int, b: int) -> int:
    """How many 4-byte words from place ``a`` on equal those from place ``b`` on; a < b."""
    same, step, end = 0, 16, len(words) // 4
    while step:
        upto = min(b + same + step, end)
        if words[4 * (a + same) : 4 * (a + upto - b)] == words[4 * (b + same) : 4 * upto]:
            same = upto - b
            if upto == end:
                break
            step *= 2
        else:
            step = (upto - b - same) // 2
    return same


def runs_of(letters: np.ndarray, least: int) -> set[tuple[int, int, int]]:
    """All runs (start, length, period) of at least ``least`` letters, which are numbers from 0."""
    n = len(letters)
    forward, backward = letters.astype(np.uint32).tobytes(), letters[::-1].astype(np.uint32).tobytes()
    found = set()
    for ordered in (letters, letters.max() - letters):
        period = np.array(lyndon_lengths(ordered.tolist()))
        place = np.arange(n)
        ends = place + period
        goes_on = letters[np.minimum(ends, n - 1)] == letters
        goes_on[ends == n] = False
        came_from = np.append(False, letters[:-1] == letters[ends[1:] - 1])
        known: dict[int, int] = {}  # period -> end of the last stretch found with it
        for i in np.flatnonzero(goes_on | came_from).tolist():
            p = int(period[i])
            if i + p <= known.get(p, 0):
                continue
            end = i + p + (common_start(forward, i, i + p) if i + p < n else 0)
            start = i - (common_start(backward, n - i - p, n - i) if i else 0)
            known[p] = end
            if end - start >= max(least, 2 * p):
                found.add((start, end - start, p))
    return found


def find_runs(words: Sequence[int], least: int = 12) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of at least ``least`` words, by start, then period.

    A run holds each of its words twice or more, so a word that a text has only once parts it into stretches.
    """
    if len(words) < least:
        return []
    _, letters, counts = np.unique(np.asarray(words), return_inverse=True, return_counts=True)
    single = np.flatnonzero(counts[letters] == 1)
    starts, ends = np.append(0, single + 1), np.append(single, len(letters))
    found = []
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        if end - start >= least:
            found += [(start + s, n, p) for s, n, p in runs_of(letters[start:end], least)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Keep one period of every run of at least ``least`` words.

    Words are runs of anything but ASCII white space.  ``text`` becomes the kept words, joined by single spaces: a word
    goes if a run has it after its first period.  Column ``runs`` (replacing one of that name) lists the runs of the
    text as it was, by start and period, in words from 0.  A null text has no words and becomes empty.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            texts, listed = [], []
            for text in batch.column("text").to_pylist():
                words = (text or "").encode("utf-8", "replace").split()
                number: dict[bytes, int] = {}
                runs = find_runs([number.setdefault(w, len(number)) for w in words], least)
                kept, at = [], 0
                for start, end in sorted((s + p, s + n) for s, n, p in runs):
                    kept += words[at:start]
                    at = max(at, end)
                texts.append(b" ".join(kept + words[at:]))
                listed.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs])
            columns = [pa.array(texts, pa.binary()).cast(pa.string()) if n == "text" else c for n, c in zip(batch.schema.names, batch.columns, strict=True)]
            batch = pa.RecordBatch.from_arrays(columns, names=batch.schema.names)
            yield with_columns(batch, {"runs": pa.array(listed, _ARROW_RUNS)})

    docs = docs.drop("runs")
    return docs.mapInArrow(collapse, T.StructType([*docs.schema.fields, T.StructField("runs", RUNS)]))


def runs_report(docs: DataFrame, least: int = 12) -> DataFrame:
    """Per document: its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("n"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[n].cast("string") for n in ("start", "length", "period")]))
    collapsed = collapse_runs(docs.select("doc_id", "text"), least).withColumn("best", best)
    longest = {"start": -F.col("best.s"), "length": F.col("best.n"), "period": -F.col("best.p")}
    return collapsed.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[column.alias(name) for name, column in longest.items()],
        F.floor(1000 * F.col("best.n") / -F.col("best.p")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
