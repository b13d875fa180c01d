"""Hashing all words of many texts at once with NumPy."""

from __future__ import annotations

import numpy as np

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
#: A random 64-bit value for each byte, zero for white space, and the factor that tells its place in the word.
VALUES = np.where(BLANK, np.uint64(0), np.random.default_rng(256).integers(1, 2**64, 256, dtype=np.uint64))
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, A-Z lower-cased, and how many each text has."""
    coded = [(t or "").encode().lower() for t in texts]  # on bytes, lower() only knows ASCII
    data = np.frombuffer(b"\n".join(coded) + b"\n", np.uint8)
    edges = np.flatnonzero(np.diff(BLANK[data].view(np.int8), prepend=1))
    starts = edges[::2]
    ends = np.cumsum([len(c) + 1 for c in coded])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.empty(0, np.uint64), counts
    # letters are weighted by their place in all texts; dividing by the weight of the word's start leaves that in the word
    letters = VALUES[data]
    letters *= np.cumprod(np.full(len(data), FACTOR, np.uint64))
    back = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(starts[-1], INVERSE, np.uint64)]))
    return mix(np.add.reduceat(letters, starts) * back[starts]), counts
