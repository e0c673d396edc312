"""Hashed sets of word shingles, computed for many texts at once."""

from __future__ import annotations

import numpy as np

from parcelflow.llm.common import binary_parts, slices

_BYTE = np.random.default_rng(20240229).integers(0, 2 ** 64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base % 2 ** 64, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z taken as a-z, and the text offsets into them."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    letter = ~_BLANK[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(letter & np.r_[True, ~letter[:-1] | edge[1:-1]])
    ends = np.flatnonzero(letter & np.r_[~letter[1:] | edge[1:-1], True]) + 1
    sums = np.r_[np.uint64(0), np.add.accumulate(_BYTE[data] * _powers(_BASE, len(data)))]
    inverse = _powers(pow(_BASE, -1, 2 ** 64), len(data))
    return _mixed((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, bounds)


def shingle_sets(column, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``words`` words, and the offsets of the texts.

    A text with fewer words has its whole sequence as the only one; one
    without words, or null, has none.
    """
    data, bounds = binary_parts(column)
    sets, sizes = [], []
    for first, last in slices(bounds):
        h, at = word_hashes(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        runs = np.zeros(max(0, len(h) - words + 1), np.uint64)
        for k in range(words):
            runs = runs * np.uint64(_BASE) + h[k:k + len(runs)]
        runs = _mixed(runs)
        for start, stop in zip(at[:-1].tolist(), at[1:].tolist()):
            if stop - start >= words:
                own = np.sort(runs[start:stop - words + 1])
                own = own[np.r_[True, own[1:] != own[:-1]]]
            elif stop > start:
                whole = stop - start
                for value in h[start:stop].tolist():
                    whole = (whole * _BASE + value) % 2 ** 64
                own = _mixed(np.array([whole], dtype=np.uint64))
            else:
                own = h[:0]
            sets.append(own)
            sizes.append(len(own))
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.r_[0, np.cumsum(sizes)].astype(np.int64)
