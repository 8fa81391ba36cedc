"""Near-duplicate vectors by lattice hashing.

Vectors are scaled to length one and projected at random to eight dimensions, where the densest lattice, E8, divides
the space into cells.  Close vectors fall into the same or neighbouring cells, so each is put into its nearest few.
Several projections make up for pairs that one of them parts.  What shares a cell is compared by cosine.

The cells of two lattices are combined, so that they stay small in large tables, too.  Cells depend on nothing but the
vector: whether two vectors are linked does not change with the rest of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carekpi.llm.components import connected_components, local_forest
from carekpi.session import cut_lineage

TILE = 2048  # vectors that one task compares with as many others
FEW = 16  # up to so many vectors of a cell are compared pair by pair, more by blocks
PAIRS = 1 << 15  # pairs handled together
ROUNDING = 1e-9  # more than products of unit vectors differ by the order in which they are summed
BUCKET_ROWS = 100_000  # placed vectors that one group holds on average, at most


class Hashing(NamedTuple):
    """How vectors of length one are put into cells."""

    tables: int  # independent choices of cells, of which a pair must share one
    lattices: int  # projections that make up a table; a vector is put into its nearest two cells of each
    width: float  # size of a cell

    @property
    def cells(self) -> int:
        return self.tables * 2**self.lattices


# Finds at least 0.9 of the pairs with a cosine of 0.9, and compares about 2 in 1,000 of unrelated pairs.
HASHING = Hashing(9, 2, 2.0)


def nearest_e8(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest lattice point and the nearest of the other half of the lattice, in doubled (whole) coordinates.

    E8 is D8 (whole coordinates with an even sum) together with D8 moved by one half in every coordinate.
    """
    found = []
    for shift in (0.0, 0.5):
        moved = points - shift
        near = np.rint(moved)
        off = moved - near
        odd = near.sum(axis=1) % 2 != 0
        worst = np.abs(off).argmax(axis=1)
        rows = np.flatnonzero(odd)
        near[rows, worst[rows]] += np.where(off[rows, worst[rows]] >= 0, 1, -1)
        found.append(near + shift)
    distance = [((points - f) ** 2).sum(axis=1) for f in found]
    first = (distance[0] <= distance[1])[:, None]
    a, b = np.where(first, found[0], found[1]), np.where(first, found[1], found[0])
    return (a * 2).astype(np.int64), (b * 2).astype(np.int64)


class Cells:
    """Numbers the cells of unit vectors with so many dimensions; no two cells have the same number."""

    def __init__(self, dimensions: int, hashing: Hashing, seed: int = 42):
        mixing = np.random.default_rng(seed)
        self.hashing = hashing
        self.factors = mixing.integers(1, 1 << 62, 9) * 2 + 1
        self.projections = mixing.standard_normal((hashing.tables, hashing.lattices, dimensions, 8))

    def of_table(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """A column for each cell that a vector has in the table."""
        keys = [np.full(len(vectors), table)]
        for projection in self.projections[table]:
            points = nearest_e8(vectors @ projection / self.hashing.width)
            sums = [(point * self.factors[:8]).sum(axis=1) for point in points]
            keys = [key * self.factors[8] + part for key in keys for part in sums]
            keys = [key ^ (key >> 29) for key in keys]
        return np.stack(keys, axis=1)


def cells(vectors: np.ndarray, hashing: Hashing, seed: int = 42) -> np.ndarray:
    """Numbers of the cells of each unit vector, all different: one column for each of ``hashing.cells``."""
    numbered = Cells(vectors.shape[1], hashing, seed)
    return np.concatenate([numbered.of_table(vectors, table) for table in range(hashing.tables)], axis=1)


def _unpacked(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1)


def cosines(units: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", units[x], units[y])


def close_pairs(units: np.ndarray, cell: np.ndarray, own: np.ndarray, i: np.ndarray, j: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows in the same cell with a cosine of ``least`` or more, each pair once."""
    order = np.lexsort((j, i, cell))
    new = np.any([np.diff(column[order]) != 0 for column in (cell, i, j)], axis=0)
    starts = np.concatenate([[0], np.flatnonzero(new) + 1])
    sizes = np.diff(np.append(starts, len(order)))
    few = (sizes <= FEW) & (i[order[starts]] == j[order[starts]])
    group = np.repeat(np.where(few, np.arange(len(few)), -1), sizes)
    for step in range(1, FEW):
        first = np.flatnonzero((group[:-step] == group[step:]) & (group[step:] >= 0))
        for start in range(0, len(first), PAIRS):
            x, y = order[first[start : start + PAIRS]], order[first[start : start + PAIRS] + step]
            near = cosines(units, x, y) >= least
            yield x[near], y[near]
    for start, size in zip(starts[~few], sizes[~few], strict=True):
        rows = order[start : start + size]
        left, right = rows[own[rows] == i[rows[0]]], rows[own[rows] == j[rows[0]]]
        for at in range(0, len(left), 256):
            block = left[at : at + 256]
            x, y = np.nonzero(units[block] @ units[right].T >= least)
            x, y = block[x], right[y]
            once = (i[rows[0]] != j[rows[0]]) | (x < y)
            yield x[once], y[once]


def in_parts(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same pairs, ``PAIRS`` at a time."""
    waiting, count = [], 0
    for pair in chain(pairs, [None]):
        if pair:
            waiting.append(pair)
            count += len(pair[0])
        if waiting and (count >= PAIRS or not pair):
            x, y = (np.concatenate(c) for c in zip(*waiting, strict=True))
            for start in range(0, count, PAIRS):
                yield x[start : start + PAIRS], y[start : start + PAIRS]
            waiting, count = [], 0


def in_first_cell(units: np.ndarray, cell: np.ndarray, x: np.ndarray, y: np.ndarray, numbered: Cells) -> np.ndarray:
    """Whether the cell of each pair is the first cell of x that y has, too."""
    here, left = np.zeros(len(x), bool), np.arange(len(x))
    for table in range(numbered.hashing.tables):
        if not len(left):
            break
        rows, at = np.unique(np.concatenate([x[left], y[left]]), return_inverse=True)
        p, q = np.split(numbered.of_table(units[rows], table)[at], 2)
        shared = (p[:, :, None] == q[:, None, :]).any(axis=2)
        some = shared.any(axis=1)
        here[left[some]] = p[some, shared[some].argmax(axis=1)] == cell[x[left[some]]]
        left = left[~some]
    return here


def compare_cells(rows: pa.Table, least: float, hashing: Hashing) -> tuple[np.ndarray, ...]:
    """Links within the cells of some placed vectors, all of one length.

    Returns ids and their numbers of links, then pairs of ids that join the same vectors as the links do.
    """
    ids, weight, own, cell, i, j = (rows.column(c).to_numpy() for c in ("id", "weight", "own", "cell", "i", "j"))
    units = _unpacked(rows.column("unit"), np.float64)
    numbered = Cells(units.shape[1], hashing)
    n = np.zeros(len(ids), np.int64)
    a, b = np.empty(0, np.int64), np.empty(0, np.int64)
    for x, y in in_parts(close_pairs(units, cell, own, i, j, least - ROUNDING)):
        x, y = np.where(ids[x] < ids[y], x, y), np.where(ids[x] < ids[y], y, x)
        x, y = x[ids[x] < ids[y]], y[ids[x] < ids[y]]
        here = in_first_cell(units, cell, x, y, numbered)
        x, y = x[here], y[here]
        linked = cosines(units, x, y) >= least
        x, y = x[linked], y[linked]
        np.add.at(n, x, weight[y])
        np.add.at(n, y, weight[x])
        p, q = local_forest(ids[x], ids[y])
        a, b = np.concatenate([a, p]), np.concatenate([b, q])
    found = np.flatnonzero(n)
    return ids[found], n[found], *local_forest(a, b)


def link_vectors(vectors: DataFrame, least: float, hashing: Hashing = HASHING) -> tuple[DataFrame, DataFrame]:
    """Counts of links found (id, n) and links that join the same ids (a, b), for unit vectors with an id and weight.

    ``size`` is a vector's length in bytes; vectors of different lengths share no cell.  Cells with more than ``TILE``
    vectors are cut into tiles, each pair of tiles a group of its own.  A pair that shares several cells is counted in
    the first.
    """
    total = vectors.count()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in batch.column("size").unique():
                same = batch.filter(pc.equal(batch.column("size"), size))
                keys = cells(_unpacked(same.column("unit"), np.float64), hashing)
                row = pa.array(np.repeat(np.arange(len(keys)), keys.shape[1]))
                yield pa.RecordBatch.from_arrays([same.column("id").take(row), same.column("size").take(row), pa.array(keys.ravel())], names=["id", "size", "cell"])

    placed = cut_lineage(vectors.select("id", "size", "unit").mapInArrow(place, "id long, size int, cell long"))
    sizes = placed.groupBy("size", "cell").agg(F.count("*").alias("n")).where("n > 1").select("size", "cell", F.ceil(F.col("n") / TILE).alias("tiles"))
    own = F.pmod(F.xxhash64("id"), F.col("tiles"))
    tiled = placed.join(sizes, ["size", "cell"]).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    tiled = tiled.select("id", "cell", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    buckets = max(4 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), total * hashing.cells // BUCKET_ROWS)
    bucket = F.pmod(F.xxhash64("size", "cell", "i", "j"), F.lit(buckets))
    located = tiled.join(vectors.select("id", "size", "unit", "weight"), "id").withColumn("bucket", bucket)

    def compare(rows: pa.Table) -> pa.Table:
        parts = [compare_cells(rows.filter(pc.equal(rows.column("size"), size)), least, hashing) for size in rows.column("size").unique()]
        ids, n, a, b = (np.concatenate(c) for c in zip(*parts, strict=True))
        return pa.table({"id": np.concatenate([ids, a]), "n": np.concatenate([n, np.zeros(len(a), np.int64)]), "b": np.concatenate([np.full(len(ids), -1), b])})

    found = cut_lineage(located.groupBy("bucket").applyInArrow(compare, "id long, n long, b long"))
    return found.where("n > 0").groupBy("id").agg(F.sum("n").alias("n")), found.where("n = 0").select(F.col("id").alias("a"), "b")


def embedding_groups(table: DataFrame, least: float = 0.9) -> DataFrame:
    """Per vector: vec_id, n_links, component_id and kept (whether it stands for its component).

    ``table`` has vec_id and embedding.  Two vectors are linked if their cosine, in double precision, is at least
    ``least``.  A vector that is null, zero or empty, or holds a null or a value that is not finite, links with nothing.
    Vectors of different lengths never link.  Equal vectors are compared once, and count as often as they occur.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = table.select("vec_id", values.alias("v")).where("v IS NOT NULL AND size(v) > 0").where(~F.coalesce(bad, F.lit(True))).where(F.exists("v", lambda x: x != 0))
    same = usable.groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for row in batch.column("v"):
                v = row.values.to_numpy()
                v = v / np.abs(v).max()
                units.append((v / np.sqrt((v * v).sum())).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("weight"), pa.array(units, pa.binary()), pa.array(map(len, units), pa.int32())], names=["id", "weight", "unit", "size"])

    distinct = cut_lineage(same.mapInArrow(scale, "id long, weight long, unit binary, size int"))
    counts, links = link_vectors(distinct, least)
    components = connected_components(links)
    classes = distinct.select("id", "weight").join(counts, "id", "left").join(components, "id", "left")
    classes = classes.select("id", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    members = usable.join(same.select("v", "id"), "v").select("vec_id", "id").join(classes, "id").drop("id")
    joined = table.select("vec_id").join(members, "vec_id", "left")
    component = F.coalesce("component_id", F.col("vec_id").cast("long"))
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
