"""An FM-index over the words of one shard of documents.

Phrases are found by backward search: the rows of the sorted suffixes that start with a phrase
form a range, and each word in front narrows it through rank counts in a wavelet tree.  The
places of the rows come from suffix positions that are kept at every eighth symbol.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Suffix order of ``symbols``; each 0 is an end of its own, ordered by position.

    Ranks of prefixes are doubled in length until all suffixes differ.
    """
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols.astype(np.int64) + ends.sum())
    step = 1
    while True:
        order, rank = _rank(rank)
        if rank[order[-1]] == len(rank) - 1:
            return order
        following = np.zeros(len(rank), np.int64)
        following[:-step] = rank[step:] + 1
        rank = rank * (len(rank) + 1) + following
        step *= 2


def _rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(np.r_[False, ranked[1:] != ranked[:-1]])
    return order, rank


class WaveletTree:
    """Rank and access on a sequence of small whole numbers, one bit per level."""

    def __init__(self, values: np.ndarray, largest: int):
        self.levels = []
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            ones = (values >> bit & 1).astype(bool)
            counts = np.zeros(len(values) + 1, np.int64)
            np.cumsum(~ones, out=counts[1:])
            self.levels.append((bit, counts, int(counts[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each ``value`` occurs before position ``at``."""
        start = np.zeros_like(at)
        for bit, zeros, total in self.levels:
            one = (value >> bit & 1).astype(bool)
            start = np.where(one, total + start - zeros[start], zeros[start])
            at = np.where(one, total + at - zeros[at], zeros[at])
        return at - start

    def access(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value at each position, and how often it occurs before."""
        value, start = np.zeros_like(at), np.zeros_like(at)
        for bit, zeros, total in self.levels:
            one = zeros[at + 1] == zeros[at]
            value |= one.astype(np.int64) << bit
            start = np.where(one, total + start - zeros[start], zeros[start])
            at = np.where(one, total + at - zeros[at], zeros[at])
        return value, at - start


class PhraseIndex:
    """FM-index of ``symbols``; 0 separates stretches that no phrase crosses."""

    def __init__(self, symbols: np.ndarray, largest: int):
        order = sort_suffixes(symbols)
        before = symbols[order - 1].astype(np.int64)  # position 0 wraps to the closing 0
        self.tree = WaveletTree(before, largest)
        self.first = np.zeros(largest + 2, np.int64)
        np.cumsum(np.bincount(symbols, minlength=largest + 1), out=self.first[1:])
        # Stretch starts are kept too, so a walk never has to cross a separator.
        kept = (order % SAMPLE == 0) | (before == 0)
        self.kept = np.concatenate([[0], np.cumsum(kept)])
        self.places = order[kept]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges [low, high) of phrases that are aligned to the right of a matrix."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.first[-1])
        for step in range(phrases.shape[1]):
            live = np.flatnonzero((lengths > step) & (low < high))
            if not len(live):
                break
            symbol = phrases[live, phrases.shape[1] - 1 - step]
            base = self.first[symbol]
            low[live] = base + self.tree.rank(symbol, low[live])
            high[live] = base + self.tree.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows: walk back until a kept position, then add the steps."""
        places = np.empty(len(rows), np.int64)
        todo, steps = np.arange(len(rows)), 0
        rows = rows.copy()
        while len(todo):
            at = rows[todo]
            found = self.kept[at + 1] > self.kept[at]
            places[todo[found]] = self.places[self.kept[at[found]]] + steps
            todo = todo[~found]
            symbol, count = self.tree.access(rows[todo])
            rows[todo] = self.first[symbol] + count
            steps += 1
        return places
