"""Hashes of the words of a text, by vector operations over its bytes."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # any odd number
SLICE = 2**22
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_powers = np.ones((2, 1), np.uint64)


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def word_hashes(text: bytes, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word (run without ASCII white space) of a UTF-8 text, in order.

    The same word has the same hash in every text and process.
    """
    found, start = [], 0
    while start < len(text):
        end = start + SLICE
        while end < len(text) and not SPACE[text[end]]:  # never cut a word
            end += 1
        found.append(_hashes(np.frombuffer(text, np.uint8, min(end, len(text)) - start, start), lower))
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _hashes(data: np.ndarray, lower: bool) -> np.ndarray:
    global _powers
    if len(data) > _powers.shape[1]:  # powers of the base and of its inverse
        n = 1 << int(len(data)).bit_length()
        factors = np.array([[BASE], [pow(BASE, -1, 2**64)]], np.uint64).repeat(n, 1)
        factors[:, 0] = 1
        _powers = np.cumprod(factors, axis=1, dtype=np.uint64)
    inside = ~SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    values = (LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers[0, :len(data)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * _powers[1, starts])


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` words in a row."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total = total * np.uint64(BASE) + words[i:len(words) - n + 1 + i]
    return mix(total)
