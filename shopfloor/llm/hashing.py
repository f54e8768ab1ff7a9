"""Vectorised 64-bit hashes of the words in a batch of texts.

Words are runs of bytes other than ASCII white space. All work is numpy over
one concatenated byte array, so the cost is a few nanoseconds per byte and no
Python object is made per word. Hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Texts are hashed in chunks of about this many bytes (one longer text is one
# chunk), which bounds memory and keeps the arrays in the processor's cache.
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and BASE ** -i modulo 2 ** 64, for i below n."""
    if len(_powers.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + (1 << 18))
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def text_bytes(text: str | None, lower: bool = True) -> bytes:
    """UTF-8 bytes of a text (none for null), with A-Z in lower case if asked."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return data.lower() if lower else data


def chunks(texts: Sequence[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about CHUNK_BYTES together."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK_BYTES:
            yield begin, i
            begin, size = i, 0
        size += len(text) + 1
    if begin < len(texts):
        yield begin, len(texts)


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (with the end appended)."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    space = _IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]) + 1
    return hashes, np.searchsorted(starts, begins)


_STEPS = (np.random.default_rng(77).integers(1, 1 << 63, 16, dtype=np.uint64) * np.uint64(2)) + np.uint64(1)


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive words; fewer words, but not none, make one run."""
    if len(words) == 0:
        return words
    size = min(length, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        total += words[i : i + n] * _STEPS[i % 16]
        total = mix(total) if size > 16 and i % 16 == 15 else total
    return mix(total)


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` bytes."""
    if len(data) < length:
        return np.zeros(0, dtype=np.uint64)
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * down[: len(data) - length + 1])
