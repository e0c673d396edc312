"""Two-stage suffix sorting of byte strings, to a limited depth."""

from __future__ import annotations

import numpy as np


def falls(data: np.ndarray, depth: int) -> np.ndarray:
    """Whether each suffix is larger than the one that starts a byte later.

    That is so where the next different byte is smaller or the string ends.
    A suffix that begins with ``depth`` equal bytes does not count as falling, so the
    answer depends on its first ``depth`` bytes only.
    """
    n = len(data)
    if not n:
        return np.zeros(0, bool)
    change = np.flatnonzero(data[1:] != data[:-1]) + 1
    following = np.r_[change, n][np.searchsorted(change, np.arange(n), side="right")]
    after = np.r_[data.astype(np.int16), -1][following]
    return (after < data) & (following - np.arange(n) < depth)


def sort_suffixes(data: bytes, starts: np.ndarray, falling: np.ndarray, depth: int) -> np.ndarray:
    """The positions ``starts`` of ``data`` in the order of the ``depth`` bytes that begin there.

    ``falling`` holds, for each position of ``data``, whether its suffix is
    larger than its successor.  Only the others are sorted directly.  The
    falling ones are induced by scanning the buckets of first bytes upwards:
    each sorted suffix puts its falling predecessor at the end of that
    one's bucket.  So the successor of a falling position must be in ``starts`` too,
    unless ``data`` ends there.
    """
    raw = np.frombuffer(data, dtype=np.uint8)
    member = np.zeros(len(raw) + 1, bool)
    member[starts] = True
    induced = member[:-1] & falling
    direct = starts[~falling[starts]]
    by_first = np.argsort(raw[direct], kind="stable")
    direct = direct[by_first]
    edges = np.searchsorted(raw[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []

    def induce(found: np.ndarray, current: int) -> np.ndarray:
        """Deal the falling predecessors of ``found`` to their buckets; returns those of the bucket being read."""
        before = found[found > 0] - 1
        before = before[induced[before]]
        first = raw[before]
        own = before[first == current]
        rest = before[first != current]
        if len(rest):
            first = raw[rest]
            by = np.argsort(first, kind="stable")
            rest, first = rest[by], first[by]
            cuts = np.flatnonzero(np.diff(first)) + 1
            for part in np.split(rest, cuts):
                waiting[raw[part[0]]].append(part)
        return own

    if len(raw) and induced[-1]:
        waiting[raw[-1]].append(np.array([len(raw) - 1]))
    for byte in range(256):
        more = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        while len(more):
            order.append(more)
            more = induce(more, byte)
        here = direct[edges[byte]:edges[byte + 1]]
        if len(here):
            here = np.array(sorted(here.tolist(), key=lambda i: data[i:i + depth]), dtype=np.int64)
            order.append(here)
            induce(here, byte)
        waiting[byte] = []
    return np.concatenate(order) if order else np.zeros(0, np.int64)


def repeated_starts(strings: list[bytes], wanted: list[int], depth: int) -> list[np.ndarray]:
    """Per string, which of its first ``wanted`` positions (one at least) begin ``depth`` bytes that begin at another position too.

    The strings are joined and sorted as one.  Past the last wanted position
    the sort goes on to one that is not falling, since falling suffixes are
    induced from their successors.  Such positions, and those whose ``depth``
    bytes would cross the end of their string, never count as a match.
    """
    if not strings:
        return []
    bases = np.cumsum([0] + [len(s) for s in strings])
    data = b"".join(strings)
    falling = falls(np.frombuffer(data, np.uint8), depth)
    starts, counts = [], np.zeros(len(data), bool)
    for base, end, n in zip(bases[:-1].tolist(), bases[1:].tolist(), wanted):
        stop = base + n
        counts[base:min(stop, end - depth + 1)] = True
        while stop < end and falling[stop - 1]:
            stop += 1
        starts.append(np.arange(base, stop))
    order = sort_suffixes(data, np.concatenate(starts), falling, depth)
    order = order[counts[order]]
    # Most neighbours differ early: only those with equal first words are compared in full.
    words = np.ndarray(len(data), dtype="u8", buffer=data + bytes(8), strides=(1,))[order]
    same = words[1:] == words[:-1] if depth >= 8 else np.ones(max(0, len(order) - 1), bool)
    alike = np.flatnonzero(same)
    same[alike] = [data[a:a + depth] == data[b:b + depth] for a, b in zip(order[alike].tolist(), order[alike + 1].tolist())]
    hit = np.zeros(len(data), bool)
    if len(order):
        hit[order[np.r_[same, False] | np.r_[False, same]]] = True
    return [hit[base:base + n] for base, n in zip(bases[:-1].tolist(), wanted)]
