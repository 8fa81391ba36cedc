"""Near-duplicate search and passage removal against brute force on small tables."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from carekpi.llm.components import connected_components
from carekpi.llm.embedding_dedup import HASHING, Hashing, cells, embedding_groups, link_vectors
from carekpi.llm.hamming_index import GrayIndex
from carekpi.llm.repeated_passages import remove_repeats
from carekpi.llm.simhash_dedup import near_links, simhash_groups, without_near_duplicates


def components(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def made_up_texts() -> list[str | None]:
    """Random words; copies, changed copies, shared passages and periodic text among them."""
    draw = random.Random(5)
    words = lambda n: [draw.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(draw.randrange(40)) for _ in range(n)]
    texts = [" ".join(words(n)) for n in (0, 1, 2, 19, 20, 21, 60, 300, 300, 300)]
    passage = " ".join(words(25))
    texts += [texts[7], texts[7].upper(), texts[8] + " tail", f"{texts[6]}\n{passage}", f"x {passage}\ty", "la " * 50, "la " * 30, None, "\x1c \u00a0"]
    return texts


def test_gray_index_finds_all_close_values():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 1 << 63, 300).astype(np.uint64)
    values = np.concatenate([base, base ^ np.uint64(1 << 40), base ^ np.uint64(5), base ^ np.uint64(7 << 20)])
    query, found = GrayIndex(values).search(values, 2)
    close = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    assert sorted(zip(query.tolist(), found.tolist(), strict=True)) == sorted(zip(*(x.tolist() for x in np.nonzero(close)), strict=True))


def test_links_survive_splitting_of_large_groups(spark):
    draw = np.random.default_rng(4)
    dense = draw.choice(1 << 14, 9000, replace=False) << 30  # more values share their other bits than a group may hold
    values = np.concatenate([dense, draw.integers(1 << 45, 1 << 62, 50)]).tolist()
    rows = spark.createDataFrame(list(enumerate(values)), "id long, simhash long")
    number = {v: i for i, v in enumerate(values)}
    flips = [1 << a | 1 << b for a in range(30, 44) for b in range(a, 44)]
    links = [(i, number[v ^ f]) for v, i in number.items() for f in flips if v ^ f in number]
    expected = components(range(len(values)), links)
    found = {r.id: r.component_id for r in connected_components(near_links(rows, 2, group=1 << 13)).collect()}
    assert {i: found.get(i, i) for i in expected} == expected


def test_components_of_a_path_a_star_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200), (3, 2)]
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 130), 100)}


def test_simhash_groups(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, simhash int")
    prints = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = components(range(len(texts)), pairs)
    found = {r.doc_id: r for r in simhash_groups(docs).collect()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert all(r.simhash % (1 << 64) == prints[i] for i, r in found.items())
    assert {r.doc_id for r in without_near_duplicates(docs).collect()} == set(expected.values())
    assert simhash_groups(docs.where("doc_id < 0")).isEmpty()


def test_embedding_groups(spark):
    draw = np.random.default_rng(6)
    base = draw.standard_normal((60, 16))
    vectors = [v.tolist() for v in np.concatenate([base, base[:20] * 3, base[20:40] + 0.05 * draw.standard_normal((20, 16))])]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    expected = components(range(len(vectors)), zip(*np.nonzero(links), strict=True))
    found = {r.vec_id: r for r in embedding_groups(rows).collect()}
    assert len(found) == len(vectors) + len(odd)
    assert all((found[i].n_links, found[i].component_id) == (links[i].sum(), c) for i, c in expected.items())
    assert [found[100 + i].n_links for i in range(8)] == [0] * 6 + [1, 1] and found[107].component_id == 106
    assert embedding_groups(rows.where("vec_id < 0")).isEmpty()


HASHINGS = [Hashing(6, 1, 1.6), HASHING, Hashing(19, 2, 1.6), Hashing(19, 3, 2.0)]


@pytest.mark.parametrize("hashing", HASHINGS)
def test_lattice_cells_are_shared_by_close_vectors(hashing):
    draw = np.random.default_rng(7)
    a, b = draw.standard_normal((2, 5000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(axis=1)[:, None] * a
    b = 0.9 * a + np.sqrt(1 - 0.81) * b / np.linalg.norm(b, axis=1)[:, None]
    x, y = cells(a, hashing), cells(b, hashing)
    assert x.shape[1] == hashing.cells
    assert np.mean([len(np.intersect1d(p, q)) > 0 for p, q in zip(x, y, strict=True)]) > 0.9


def test_comparisons_of_a_vector_hardly_grow_with_the_table():
    draw = np.random.default_rng(8)
    compared = []
    for count in (10_000, 100_000):
        vectors = draw.standard_normal((count, 64))
        placed = cells(vectors / np.linalg.norm(vectors, axis=1)[:, None], HASHING)
        sizes = np.unique(placed, return_counts=True)[1]
        compared.append((sizes * (sizes - 1)).sum() / count)
    assert max(compared) < 200


@pytest.mark.parametrize("hashing", HASHINGS[1:])
def test_links_found_with_several_lattices(spark, hashing):
    draw = np.random.default_rng(9)
    base = draw.standard_normal((300, 24))
    unit = np.concatenate([base, base[:100] + 0.1 * draw.standard_normal((100, 24))])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    rows = [(i, i % 3 + 1, v.tobytes(), 192) for i, v in enumerate(unit)] + [(1000 + i, 1, np.array([1.0, 0.0]).tobytes(), 16) for i in range(2)]
    counts, links = link_vectors(spark.createDataFrame(rows, "id long, weight long, unit binary, size int"), 0.9, hashing)
    close = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    expected = {i: int(n) for i, n in enumerate(close @ (np.arange(len(unit)) % 3 + 1)) if n} | {1000: 1, 1001: 1}
    assert {r.id: r.n for r in counts.collect()} == expected
    assert all(a >= 1000 or close[a, b] for a, b in links.collect())


def test_links_do_not_depend_on_the_number_of_vectors(spark):
    draw = np.random.default_rng(10)
    a, b, other = draw.standard_normal((400, 64)), draw.standard_normal((400, 64)), draw.standard_normal((66_000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(axis=1)[:, None] * a
    b = 0.901 * a + np.sqrt(1 - 0.901**2) * b / np.linalg.norm(b, axis=1)[:, None]
    unit = np.concatenate([a, b, other / np.linalg.norm(other, axis=1)[:, None]])
    table = pa.table({"id": np.arange(len(unit)), "weight": np.ones(len(unit), np.int64), "unit": [v.tobytes() for v in unit], "size": np.full(len(unit), 512, np.int32)})
    few, many = ({(r.id, r.n) for r in link_vectors(spark.createDataFrame(t), 0.9)[0].collect()} for t in (table.slice(0, 800), table))
    assert few == many and len(few) > 0.9 * 800


def test_repeated_passages(spark):
    texts = made_up_texts()
    rows = [(i, t, "kept", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int").repartition(4)
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        hit = set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            hit |= set(range(start, start + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (" ".join(w for k, w in enumerate(words) if k not in hit), len(words), len(hit))
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeats(docs).collect()} == expected
    assert remove_repeats(docs.where("doc_id < 0")).isEmpty()


def test_repeated_passages_of_rows_that_share_or_lack_a_doc_id(spark):
    words = [f"w{i}" for i in range(100)]
    a, b, c = " ".join(words[:30]), " ".join(words[30:60]), " ".join(words[60:90])
    rows = [(1, a), (1, a), (2, f"x {a} y"), (3, f"{b} end"), (3, f"start {b}"), (None, f"{a} tail"), (None, c), (None, c), (None, f"{c} more")]
    for parts in (1, 9):  # copies in one batch, and in different ones
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        found = sorted((r.doc_id or 0, r.text) for r in remove_repeats(docs).collect())
        assert [t for d, t in found if d] == [a, a, "x y", "start", f"{b} end"]
        unnumbered = sorted(t for d, t in found if not d)
        assert unnumbered in (sorted(["tail", c, c, "more"]), sorted(["tail", "", "", f"{c} more"]))


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(2, a), (2, a), (5, a), (None, a), (None, b), (None, b), (7, c), (7, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted((r.doc_id or 0, r.text) for r in without_near_duplicates(docs).collect())
    assert kept == [(0, b), (2, a), (7, c), (7, d)]
