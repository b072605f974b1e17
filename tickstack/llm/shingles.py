"""Words and word shingles of whole texts as 64-bit hashes, computed with numpy."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers_to(size: int) -> np.ndarray:
    global _powers
    if len(_powers) < size:
        factors = np.full(2 * size, _BASE, np.uint64)
        factors[0] = 1
        _powers = np.cumprod(factors)
    return _powers[:size]


def word_hashes(text: str | None) -> np.ndarray:
    """A hash per word in order: runs without ASCII white space, with A to Z in lower case."""
    if not text:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    inside = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # Horner's rule for all words at once: a byte weighs by its distance to its word's end.
    word = np.repeat(np.arange(len(starts)), ends - starts)
    letters = data[inside[1:-1]].astype(np.uint64) + np.uint64(1)
    distance = np.repeat(np.cumsum(ends - starts), ends - starts) - np.arange(len(word)) - 1
    weighed = letters * _powers_to(int((ends - starts).max()))[distance]
    first = np.concatenate([[0], np.cumsum(ends - starts)[:-1]])
    return mix(np.add.reduceat(weighed, first))


def shingle_set(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of ``width`` words in a row; of the whole sequence if it is shorter."""
    width = min(width, len(words))
    if not width:
        return words
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = mix(total + words[i:len(words) - width + 1 + i])
    return np.unique(total)
