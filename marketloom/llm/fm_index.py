"""A compressed full-text index over word codes, searched for many patterns at
once.

The index is the Burrows-Wheeler transform of the text in a wavelet matrix:
one packed bit per word and level, with a count per 64 bits. Backward search
extends a match by the word before it and keeps the range of suffixes that
start with the match, whose size is the number of its occurrences.
"""

from __future__ import annotations

import numpy as np

from marketloom.llm import arrays


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Places of all suffixes in order, by prefix doubling."""
    n, step = len(codes), 1
    _, rank = np.unique(codes, return_inverse=True)
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[: n - step] = rank[step:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(arrays.run_starts(key[order])) - 1
        step *= 2
        if step >= n or rank[order[-1]] == n - 1:
            return order


class _Bits:
    """A bit vector that tells how many ones lie before a place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, dtype=np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def ones(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        mask = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class Index:
    """Index of a text of codes; code 0 separates and never matches."""

    def __init__(self, codes: np.ndarray):
        # Separators are all different, so no suffix order looks past one.
        breaks = codes == 0
        distinct = codes + np.count_nonzero(breaks)
        distinct[breaks] = np.arange(np.count_nonzero(breaks))
        self.codes = codes
        column = codes[suffix_array(distinct) - 1]
        top = int(codes.max(initial=0)) + 1
        self.levels, sizes = [], np.bincount(codes, minlength=top)
        place = np.zeros(top, dtype=np.int64)
        for shift in range(max(1, (top - 1).bit_length()) - 1, -1, -1):
            bit = column >> shift & 1
            level = (shift, _Bits(bit), len(bit) - int(bit.sum()))
            self.levels.append(level)
            place = self._step(level, np.arange(top), place)
            column = np.concatenate((column[bit == 0], column[bit == 1]))
        # Where each code's suffixes begin, less where the matrix puts its first.
        self.shift = np.cumsum(sizes) - sizes - place

    @staticmethod
    def _step(level: tuple[int, _Bits, int], code: np.ndarray, place: np.ndarray) -> np.ndarray:
        shift, bits, zeros = level
        ones = bits.ones(place)
        return np.where(code >> shift & 1, zeros + ones, place - ones)

    def extend(self, code: np.ndarray, place: np.ndarray) -> np.ndarray:
        """A boundary of suffix ranges after putting ``code`` before them."""
        for level in self.levels:
            place = self._step(level, code, place)
        return place + self.shift[code]

    def matches(self, last: np.ndarray, lowest: np.ndarray) -> np.ndarray:
        """For patterns that end at places ``last`` of the text: the first
        place, not below ``lowest``, from which the text up to there occurs at
        least twice."""
        first = last + 1
        live = np.arange(len(last))
        low, high = np.zeros(len(last), dtype=np.int64), np.full(len(last), len(self.codes))
        while len(live):
            code = self.codes[first[live] - 1]
            ends = self.extend(np.concatenate((code, code)), np.concatenate((low, high)))
            low, high = ends[: len(live)], ends[len(live) :]
            more = (code > 0) & (high - low >= 2)
            first[live[more]] -= 1
            more &= first[live] > lowest[live]
            live, low, high = live[more], low[more], high[more]
        return first


def repeated_windows(index: Index, first: np.ndarray, last: np.ndarray, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ranges of windows (first and last start) that occur at least twice,
    among the windows that start from ``first`` to ``last``.

    Each search starts at the middle window of a range and settles all windows
    that lie in the match it finds or that hold the mismatch it ends at.
    """
    found = []
    while len(first):
        middle = (first + last) // 2
        match = index.matches(middle + width - 1, first)
        good = match <= middle
        found.append((match[good], middle[good]))
        left = np.where(good, match, middle) - 1
        right = np.where(good, middle + 1, match)
        first, last = np.concatenate((first, right)), np.concatenate((left, last))
        open_ranges = first <= last
        first, last = first[open_ranges], last[open_ranges]
    return found
