"""Suffix arrays and common prefixes of byte strings in numpy."""

from __future__ import annotations

import numpy as np


def _leading_eight(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position (zeros beyond the end) as one big-endian number."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    out = np.zeros(len(data), dtype=np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | padded[i : i + len(data)]
    return out


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order."""
    return sorted_suffixes(data, len(data) + 8)[0]


def sorted_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all suffixes, sorted by their first ``depth`` bytes (8 or more), and where these differ from the ones before.

    Suffixes are sorted by eight bytes first (Larsson and Sadakane's refinement).
    Then the sorted length doubles in each round, up to ``depth``, and only groups
    that are still tied are sorted again, by the rank of what follows.
    """
    n = len(data)
    key = _leading_eight(data)
    order = np.argsort(key, kind="stable")
    # Zeros stand for the end, so suffixes of the last eight bytes are ranked apart by length.
    tail = np.minimum(n - order, 8)
    order = order[np.lexsort((tail, key[order]))] if n and (data[-min(n, 64) :] == 0).any() else order
    heads = np.ones(n, dtype=bool)
    heads[1:] = key[order][1:] != key[order][:-1]
    if n and (data[-min(n, 64) :] == 0).any():
        tail = np.minimum(n - order, 8)
        heads[1:] |= tail[1:] != tail[:-1]
    rank = np.full(n + 1, -1, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(n), 0))
    length = 8
    while length < depth and not heads.all():
        step = min(length, depth - length)
        tied = ~heads
        tied[:-1] |= ~heads[1:]
        places = np.flatnonzero(tied)
        suffixes = order[places]
        follow = rank[np.minimum(suffixes + step, n)]
        pair = rank[suffixes] * (n + 1) + follow + 1
        again = np.argsort(pair, kind="stable")
        order[places], pair = suffixes[again], pair[again]
        heads[places[1:]] = pair[1:] != pair[:-1]
        heads[places[0]] = True
        starts = np.maximum.accumulate(np.where(heads[places], places, 0))
        rank[order[places]] = starts
        length += step
    return order, heads


def common_prefixes(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix with the one before it in order (Kasai's rule).

    In text order the length falls by at most one from position to position.
    Where the bytes before both suffixes are equal it falls by exactly one, so
    only the other positions are compared.
    """
    n = len(data)
    before = np.full(n, -1, dtype=np.int64)
    before[suffixes[1:]] = suffixes[:-1]
    compared = np.ones(n, dtype=bool)
    inner = np.flatnonzero(before[1:] > 0) + 1
    compared[inner] = data[inner - 1] != data[before[inner] - 1]
    places = np.flatnonzero(compared & (before >= 0))
    lengths = np.zeros(n, dtype=np.int64)
    padded = np.concatenate([data.astype(np.int16), [-1]])
    left, right = places, before[places]
    while len(places):
        same = padded[np.minimum(left, n)] == padded[np.minimum(right, n)]
        same &= (left < n) & (right < n)
        places, left, right = places[same], left[same] + 1, right[same] + 1
        lengths[places] += 1
    last = np.maximum.accumulate(np.where(compared, np.arange(n), 0))
    lengths = np.maximum(lengths[last] - (np.arange(n) - last), 0)
    return lengths[suffixes]
