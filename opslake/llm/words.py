"""Words and word runs of many texts at once, as hashes in numpy arrays.

Words are runs of bytes other than ASCII white space. Texts come as joined
bytes with offsets, see ``corpus.byte_slices``.
"""

from __future__ import annotations

import numpy as np

from opslake.llm.corpus import mix

SPACE = np.isin(np.arange(256), list(b"\t\n\x0b\x0c\r "))
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first and last place of every word, and where each text's words begin in these arrays.

    A word's hash is a polynomial of its bytes, taken from running sums over
    all bytes, so the cost does not depend on how words are cut.
    """
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[1:-1][offsets[1:-1] < len(data)]
    begins[cuts] = inside[cuts]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    before = cuts[cuts > 0] - 1
    stops[before] = inside[before]
    first, last = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LETTERS[data] * _powers(BASE, len(data)), out=sums[1:])
    hashes = mix((sums[last] - sums[first]) * _powers(INVERSE, len(data) + 1)[first] + (last - first).astype(np.uint64))
    return hashes, first, last, np.searchsorted(first, offsets)


def hashed_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on; runs near the end wrap into what follows and are the caller's to drop."""
    total = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for i in range(length):
        total *= np.uint64(BASE)
        total += hashes[i : i + len(total)]
    return mix(total)
