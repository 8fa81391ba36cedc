"""A hierarchical index of 64-bit fingerprints for all pairs within a few bits.

Sorted by Gray rank, fingerprints that follow each other share most bits.  A group of neighbours is described by the
bits all of them share (its pattern and mask).  Each level of the tree joins two groups of the level below, so the
bits shared by a large group sit in one upper node.  A search compares a fingerprint with a node's shared bits; once
these alone differ in too many places, the whole group is passed over.
"""

from __future__ import annotations

import numpy as np


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """The place of each value in the Gray code, where neighbours differ in one bit."""
    rank = fingerprints.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank ^ (rank >> np.uint64(shift))
    return rank


class GrayIndex:
    """Index of unsigned 64-bit values."""

    def __init__(self, fingerprints: np.ndarray):
        self.order = np.argsort(gray_rank(fingerprints), kind="stable")
        leaves = fingerprints[self.order].astype(np.uint64)
        self.levels = [(leaves, leaves)]  # bits set in all values of a group, and bits set in any
        while len(self.levels[-1][0]) > 1:
            every, some = self.levels[-1]
            if len(every) % 2:
                every, some = np.append(every, every[-1]), np.append(some, some[-1])
            self.levels.append((every[::2] & every[1::2], some[::2] | some[1::2]))

    def search(self, queries: np.ndarray, bits: int, block: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query's number and an indexed value's number that differ in at most ``bits`` bits."""
        found = [self._search(queries[i : i + block].astype(np.uint64), bits, i) for i in range(0, len(queries), block)]
        return np.concatenate([np.empty(0, np.int64), *(q for q, _ in found)]), np.concatenate([np.empty(0, np.int64), *(v for _, v in found)])

    def _search(self, queries: np.ndarray, bits: int, offset: int) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.order):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        query, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        for depth in reversed(range(len(self.levels))):
            every, some = self.levels[depth]
            if depth < len(self.levels) - 1:
                query, node = np.repeat(query, 2), np.repeat(node * 2, 2)
                node[1::2] += 1
                there = node < len(every)
                query, node = query[there], node[there]
            q = queries[query]
            differ = np.bitwise_count((every[node] & ~q) | (q & ~some[node]))
            near = differ <= bits
            query, node = query[near], node[near]
        return query + offset, self.order[node]
