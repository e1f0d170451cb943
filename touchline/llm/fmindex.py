"""A compressed full-text index over a sequence of symbols.

The text is kept as its Burrows-Wheeler transform in a wavelet matrix: one bit
per symbol and level with running counts.  Backward search extends a pattern
to the left one symbol at a time, for many patterns at once.
"""

import numpy as np


class BitRank:
    """Bits with the number of set bits before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]])
        self.zeros = len(bits) - int(np.count_nonzero(bits))

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)


def sort_suffixes(text: np.ndarray, depth: int, known: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes, sorted by their first ``depth`` symbols or more,
    and the rank of each suffix by its first ``known`` symbols, a power of two."""
    rank, width = text.astype(np.int64), 1
    by_known = rank
    while width < depth:
        after = np.zeros_like(rank)
        after[:-width] = rank[width:] + 1
        keys = rank * (len(text) + 2) + after
        order = np.argsort(keys, kind="stable")
        sorted_keys = keys[order]
        rank = np.empty_like(rank)
        rank[order] = np.concatenate([[0], np.cumsum(sorted_keys[1:] != sorted_keys[:-1])])
        width *= 2
        if width == known:
            by_known = rank
    return np.argsort(rank, kind="stable"), by_known


class FMIndex:
    """Index of ``text``, symbols from 0 up to less than its length plus one,
    for patterns of up to ``depth`` symbols that stand in the text.

    Sorting has already found the suffixes that share their first symbols, up to the
    power of two below ``depth``; searches start from these."""

    def __init__(self, text: np.ndarray, depth: int):
        self.known = 1 << (depth.bit_length() - 1)
        self.suffixes, self.rank = sort_suffixes(text, depth + 1, self.known)
        self.bounds = np.concatenate([[0], np.cumsum(np.bincount(self.rank))])
        last = text[self.suffixes - 1]
        n_symbols = int(text.max()) + 1
        self.levels = []
        path = np.zeros(n_symbols, np.int64)
        symbols = np.arange(n_symbols)
        for shift in reversed(range(max(1, (n_symbols - 1).bit_length()))):
            bits = BitRank((last >> shift) & 1 == 1)
            self.levels.append((shift, bits))
            path = self._down(bits, (symbols >> shift) & 1 == 1, path)
            last = np.concatenate([last[(last >> shift) & 1 == 0], last[(last >> shift) & 1 == 1]])
        # From a place at the bottom of the matrix to the place among the sorted suffixes.
        self.shift = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))[:-1]]) - path

    @staticmethod
    def _down(bits: BitRank, is_one: np.ndarray, at: np.ndarray) -> np.ndarray:
        ones = bits.ones_before(at)
        return np.where(is_one, bits.zeros + ones, at - ones)

    def extend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Bounds of the suffix ranges once each pattern has its symbol in
        front; ``at`` holds the bounds before."""
        moved = at
        for shift, bits in self.levels:
            moved = self._down(bits, (symbols >> shift) & 1 == 1, moved)
        return moved + self.shift[symbols]

    def ranges(self, text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For the ``length`` symbols of ``text``, at least ``known``, before each of
        ``ends``, the range of suffixes that start with them.  A search stops early
        once a single suffix is left; its range is then the last one reached."""
        rank = self.rank[ends - self.known]
        low, high = self.bounds[rank], self.bounds[rank + 1]
        going = np.flatnonzero(high - low > 1)
        for back in range(self.known + 1, length + 1):
            symbols = text[ends[going] - back]
            both = self.extend(np.concatenate([symbols, symbols]), np.concatenate([low[going], high[going]]))
            low[going], high[going] = both[: len(going)], both[len(going) :]
            going = going[high[going] - low[going] > 1]
        return low, high
