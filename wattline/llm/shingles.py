"""Hashes of word shingles, computed for many texts at once on their UTF-8 bytes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
STEPS = [0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA24BAED4963EE407, 0x9FB21C651E98DF25]


def spread(values: np.ndarray) -> np.ndarray:
    """Each number as another one whose bits all depend on all of its bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of BASE and of its inverse for ``length`` bytes or more."""
    return _powers(1 << max(23, length.bit_length()))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of BASE and of its inverse, modulo 2**64."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of ``data`` from each start to its end."""
    up, inverse = powers(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return spread((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts in a row, and where each text's words start, and the end.

    A-Z count as a-z. Words are runs of bytes other than 32 and 9 to 13.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    inside = (data != 32) & ((data < 9) | (data > 13))
    # A word also ends where its text does.
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    starts = np.flatnonzero(inside & (first[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (first[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    lower = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    return hashed(lower, starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``size`` words, as sorted hashes of 63 bits.

    A text with fewer words has one shingle of them all; without words, none.
    """
    words, starts = word_hashes(texts)
    grams = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for i in range(size):
        grams += words[i : i + len(grams)] * np.uint64(STEPS[i % len(STEPS)] + 2 * i)
    grams = spread(grams) >> np.uint64(1)
    out = []
    for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if end - start >= size:
            out.append(np.unique(grams[start : end - size + 1]).view(np.int64))
        elif end > start:
            steps = np.array([STEPS[i % len(STEPS)] + 2 * i for i in range(end - start)], dtype=np.uint64)
            whole = spread((words[start:end] * steps).sum(keepdims=True) + np.uint64(end - start))
            out.append((whole >> np.uint64(1)).view(np.int64))
        else:
            out.append(np.zeros(0, dtype=np.int64))
    return out
