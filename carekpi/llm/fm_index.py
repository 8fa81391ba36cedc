"""An FM-index over sequences of word numbers, for many phrases searched at once.

The index keeps the last column of the sorted rotations (as a wavelet tree, one row of bits per binary digit of a
word number), where each word's rotations begin, and every few positions the place in the text.  A phrase is found
by walking back from its last word; places come from walking on to the next sampled position.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by doubling the length that is compared until all differ."""
    rank = text.astype(np.int64)
    length, n = 1, len(text)
    while True:
        after = np.zeros(n, np.int64)
        after[: max(n - length, 0)] = rank[length:] + 1
        key = rank * (max(n, int(rank.max(initial=0))) + 2) + after
        order = np.argsort(key, kind="stable")
        steps = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)]) if n else np.empty(0, np.int64)
        rank[order] = steps
        if not n or steps[-1] == n - 1:
            return order
        length *= 2


class WaveletTree:
    """How often a word number occurs before a position, for arrays of both."""

    def __init__(self, values: np.ndarray):
        self.bits = max(int(values.max(initial=0)).bit_length(), 1)
        self.ones, self.zeros = [], []
        for digit in reversed(range(self.bits)):
            ones = (values >> digit & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]))
            self.zeros.append(int(len(values) - self.ones[-1][-1]))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for level, digit in enumerate(reversed(range(self.bits))):
            ones, one = self.ones[level], (value >> digit & 1).astype(bool)
            a, b = ones[start], ones[position]
            start, position = np.where(one, self.zeros[level] + a, start - a), np.where(one, self.zeros[level] + b, position - b)
        return position - start


class FMIndex:
    """``text`` holds word numbers from 1 on, with 0 between separate sequences."""

    def __init__(self, text: np.ndarray, step: int = 8):
        text = np.append(text + 1, 0).astype(np.int64)  # a least sign ends the text
        order = suffix_array(text)
        self.last = text[order - 1]
        self.tree = WaveletTree(self.last)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.sampled = order % step == 0
        self.samples = order[self.sampled]
        self.sample_at = np.cumsum(self.sampled) - 1

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the sorted suffixes that start with each phrase (all of one length): first, and one past the last."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for column in (phrases + 1).T[::-1]:
            known = np.minimum(column, len(self.before) - 2)
            low, high = (self.before[known] + self.tree.rank(known, x) for x in (low, high))
            high = np.where((column == known) & (low < high), high, low)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text position of each row."""
        found, steps, left = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        while len(left):
            there = self.sampled[rows]
            found[left[there]] = self.samples[self.sample_at[rows[there]]] + steps
            left, rows, steps = left[~there], rows[~there], steps + 1
            word = self.last[rows]
            rows = self.before[word] + self.tree.rank(word, rows)
        return found
