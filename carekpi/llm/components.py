"""Connected components of links between ids, computed by joins only."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carekpi.session import cut_lineage


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """For every id with a link: the smallest id that its links reach.  Columns id and component_id.

    Each round points every id at the smallest neighbour it knows, and its other neighbours at that one, then
    points larger neighbours of each id at the smallest (large and small stars in turn), until all links lead to the
    root of a star.  The number of rounds grows with the logarithm of the longest path; the number of links never
    grows.  A link may occur in both directions, repeatedly, or lead to itself.
    """
    edges = links.select(F.greatest(left, right).cast("long").alias("u"), F.least(left, right).cast("long").alias("v")).where("u > v").distinct()
    edges = cut_lineage(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        roots = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(roots, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        linked = cut_lineage(small)
        # All stars: every id has one link, and no root has a link of its own.
        state = linked.groupBy("u").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
        if state <= 1 and not linked.join(linked.select(F.col("u").alias("v")).distinct(), "v", "left_semi").take(1):
            break
        edges = linked
    members = linked.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    return members.unionByName(linked.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())


def local_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same ids as the given ones, each id to the smallest it reaches: arrays in, arrays out.

    Applied within tasks, so that a group of n ids leaves at most n - 1 links.
    """
    if not len(a):
        return a, b
    ids, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = where[: len(a)], where[len(a) :]
    root = np.arange(len(ids))
    while True:
        p, q = root[x], root[y]
        if (p == q).all():
            break
        np.minimum.at(root, np.maximum(p, q), np.minimum(p, q))
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(ids))
    return ids[moved], ids[root[moved]]
