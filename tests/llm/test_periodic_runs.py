"""Runs of repeating words against a search that tries every period."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from carekpi.llm.periodic_runs import collapse_runs, find_runs, lyndon_lengths, runs_report

WORDS = st.integers(1, 4).flatmap(lambda kinds: st.lists(st.integers(0, kinds - 1), min_size=1, max_size=40))


def runs_by_trial(words: list, least: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        equal = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = None
        for place, same in enumerate(equal):
            if same and start is None:
                start = place
            elif not same and start is not None:
                length = place + period - start
                covered = any(s <= start and start + length <= s + n and period % p == 0 for s, n, p in found)
                if length >= max(least, 2 * period) and not covered:
                    found.append((start, length, period))
                start = None
    return sorted((r for r in found if r[1] >= least), key=lambda r: (r[0], r[2]))


@settings(max_examples=500, deadline=None)
@given(WORDS, st.sampled_from([2, 5, 12]))
def test_runs_equal_those_found_by_trial(words, least):
    assert find_runs(words, least) == runs_by_trial(words, least)


@settings(max_examples=300, deadline=None)
@given(WORDS)
def test_lyndon_lengths(words):
    n = len(words)
    for i, found in enumerate(lyndon_lengths(words)):
        is_lyndon = [all(words[i : i + m] < words[i + k : i + m] for k in range(1, m)) for m in range(1, n - i + 1)]
        assert found == max(m for m, yes in enumerate(is_lyndon, 1) if yes)


# Made up for the tests: a phrase said five times, one word for ever, white space of all kinds, repeated rows.
ROWS = [
    (0, None), (1, ""), (2, "so " + "one two three " * 5 + "one end"), (3, "no\t" * 50_000), (4, "a b c d e f g h i j k l m"),
    (4, "a b c d e f g h i j k l m"), (None, " x\x0by\n" * 6),
]


def test_texts_are_collapsed(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in ROWS], "doc_id long, text string, runs int").repartition(2)
    found = {(r.doc_id, r.text): [tuple(x) for x in r.runs] for r in collapse_runs(docs).collect()}
    assert found == {
        (0, ""): [], (1, ""): [], (2, "so one two three end"): [(1, 16, 3)], (3, "no"): [(0, 50_000, 1)],
        (4, "a b c d e f g h i j k l m"): [], (None, "x y"): [(0, 12, 2)],
    }


def test_report(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    rows = {r.doc_id: r for r in runs_report(docs).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[2]) == (2, 1, 1, 16, 3, 5333, digest("1,16,3\n"), digest("so one two three end"))
    assert tuple(rows[0]) == (0, 0, None, None, None, None, digest(""), digest(""))
    assert runs_report(docs.where("doc_id > 9")).isEmpty()
