"""An FM-index over the words of one training shard.

The index holds the Burrows-Wheeler transform of the shard's words as a wavelet
matrix, whose ranks drive backward search, and every eighth suffix position,
from which occurrences are located.
"""

from __future__ import annotations

import numpy as np

SAMPLED_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in their order, by prefix doubling."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - width] = rank[width:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        width *= 2
        if width >= n or rank[order[-1]] == n - 1:
            return order


class WaveletMatrix:
    """Counts how often a symbol occurs before a position, one bit per level."""

    def __init__(self, symbols: np.ndarray, alphabet: int) -> None:
        self.levels = []
        for bit in range(max(1, int(alphabet - 1).bit_length()) - 1, -1, -1):
            ones = (symbols >> bit) & 1
            self.levels.append((bit, len(symbols) - int(ones.sum()), np.concatenate(([0], np.cumsum(ones)))))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))
        self.first = np.zeros(alphabet, np.int64)
        self.first = self.rank(np.arange(alphabet), np.zeros(alphabet, np.int64))

    def rank(self, symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
        at = before
        for bit, zeros, ones in self.levels:
            up = ones[at]
            at = np.where((symbols >> bit) & 1, zeros + up, at - up)
        return at - self.first[symbols]


class FmIndex:
    """``symbols`` are numbers from 1 below ``alphabet``; 0 is kept for the end."""

    def __init__(self, symbols: np.ndarray, alphabet: int) -> None:
        symbols = np.append(symbols, 0)
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.below = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=alphabet))))
        self.ranks = WaveletMatrix(self.last, alphabet)
        self.sampled = order % SAMPLED_EVERY == 0
        self.sample_no = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of each phrase: phrase numbers and positions.

        ``phrases`` has a row for each phrase, its symbols at the right end.
        """
        live = np.arange(len(phrases))
        low, high = np.zeros(len(live), np.int64), np.full(len(live), len(self.last))
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for step in range(1, phrases.shape[1] + 1):
            symbols = phrases[live, -step]
            low = self.below[symbols] + self.ranks.rank(symbols, low)
            high = self.below[symbols] + self.ranks.rank(symbols, high)
            full = lengths[live] == step
            found = high > low
            done.append((live[full & found], low[full & found], high[full & found]))
            going = found & ~full
            live, low, high = live[going], low[going], high[going]
            if not len(live):
                break
        which, low, high = (np.concatenate(x) for x in zip(*done))
        times = high - low
        ends = np.cumsum(times)
        rows = np.arange(ends[-1] if len(ends) else 0) + np.repeat(low - ends + times, times)
        return np.repeat(which, times), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes: step back through the text to a sampled one."""
        found, rows = np.zeros(len(rows), np.int64), rows.copy()
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            at = rows[open_]
            known = self.sampled[at]
            found[open_[known]] = self.samples[self.sample_no[at[known]]] + steps
            open_, at = open_[~known], at[~known]
            rows[open_] = self.below[self.last[at]] + self.ranks.rank(self.last[at], at)
            steps += 1
        return found
