"""Full-text index of a word sequence: backward search and location of phrases.

The sequence is a row of symbols; 0 ends a run and matches nothing. Rows of the
index are its suffixes in sorted order; the symbol before each suffix is kept in
a wavelet matrix, whose ranks answer a step of the search for all phrases at once.
"""

from __future__ import annotations

import numpy as np

#: Every so many positions a suffix keeps its position; others walk back to one that does.
SAMPLE = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in sorted order; each 0 differs from all others and sorts first."""
    breaks = symbols == 0
    rank = np.where(breaks, np.cumsum(breaks) - 1, symbols.astype(np.int64) + breaks.sum())
    size, reach = len(symbols), 1
    while True:
        ahead = np.zeros(size, np.int64)
        ahead[:-reach] = rank[reach:] + 1
        key = rank * (max(int(rank.max()), size) + 2) + ahead
        order = np.argsort(key, kind="stable")
        new = np.diff(key[order], prepend=-1) > 0
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(new) - 1
        reach *= 2
        if new.all() or reach >= size:
            return order


class FmIndex:
    def __init__(self, symbols: np.ndarray) -> None:
        """``symbols`` must end with 0."""
        order = suffix_order(symbols)
        before = symbols[order - 1]
        before[order == 0] = 0
        self.first = np.searchsorted(symbols[order], np.arange(int(symbols.max()) + 2))
        self.levels, self.zeros = [], []
        row = before
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = row >> bit & 1
            self.levels.append(np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]))
            self.zeros.append(len(row) - int(ones.sum()))
            row = np.concatenate([row[ones == 0], row[ones == 1]])
        self.origin = self._descend(np.arange(len(self.first)), np.zeros(len(self.first), np.int64))
        self.sampled = (order % SAMPLE == 0) | (before == 0)
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.positions = order[self.sampled]

    def _descend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for depth, (ones, zeros) in enumerate(zip(self.levels, self.zeros)):
            bits = symbols >> (len(self.levels) - 1 - depth) & 1
            rows = np.where(bits == 1, zeros + ones[rows], rows - ones[rows])
        return rows

    def _step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Where suffixes that start with ``symbols`` and go on below ``rows`` end."""
        return self.first[symbols] + self._descend(symbols, rows) - self.origin[symbols]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row (exclusive) of the suffixes that start with each row of ``phrases``."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.sampled))
        for symbols in phrases.T[::-1]:
            known = symbols < len(self.first) - 1
            symbols = np.where(known, symbols, 0)
            low, high = self._step(symbols, low), np.where(known, self._step(symbols, high), 0)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the sequence of the suffixes in ``rows``."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            place, symbol = rows[walking], np.zeros(len(walking), np.int64)
            for ones, zeros in zip(self.levels, self.zeros):
                bit = ones[place + 1] - ones[place]
                place = np.where(bit == 1, zeros + ones[place], place - ones[place])
                symbol = symbol << 1 | bit
            rows[walking] = self.first[symbol] + place - self.origin[symbol]
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.positions[self.sample_rank[rows]] + steps
