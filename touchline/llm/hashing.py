"""Hashes of words and of word sequences, as numpy arrays."""

import numpy as np
import xxhash

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xC2B2AE3D27D4EB4F)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive words.

    Polynomial hashes of runs of 1, 2, 4, ... words are put together to the
    size asked for, then mixed.
    """
    n = len(hashes) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    total, length, part, width = None, 0, hashes, 1
    while True:
        if size & width:
            total = part if total is None else total[: len(part) - length] * _power(width) + part[length:]
            length += width
        if length == size:
            break
        part = part[:-width] * _power(width) + part[width:]
        width *= 2
    total = total[:n].copy()
    total ^= total >> np.uint64(31)
    total *= MIX
    return total ^ (total >> np.uint64(29))


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(BASE, exponent, 1 << 64))
