"""Hashes of words and five-word shingles, computed for whole Arrow batches at once.

A text column of an Arrow batch is one run of UTF-8 bytes with offsets. The
functions below find words and hash them with array arithmetic over that run,
so no Python string is made and no loop runs per word. Words are what
stands between ASCII white space; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Bytes hashed at a time; a longer text is hashed whole, in a block of its own.
BLOCK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                    0xA0761D6478BD642F], np.uint64)
_powers: dict[int, np.ndarray] = {}


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``limit`` bytes; every row is in exactly one range."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return _LOWER[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that sorting by them is a random order."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if len(known) <= 4 * BLOCK_BYTES:
            _powers[base] = known
    return known[:n]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and how many words stand before each row (one more entry at the end)."""
    data = data[offsets[0]:offsets[-1]]
    edges = offsets - offsets[0]
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = ~_SPACE[data]
    joined = np.zeros(len(data) + 1, bool)  # a word goes on from the byte before
    joined[1:-1] = solid[1:] & solid[:-1]
    joined[edges] = False
    first = np.flatnonzero(solid & ~joined[:-1])
    last = np.flatnonzero(solid & ~joined[1:]) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data] + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    hashes = (sums[last] - sums[first]) * powers(pow(_BASE, -1, 1 << 64), len(data))[first]
    return mix(hashes), np.searchsorted(first, edges)


def shingles(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes (int64) of its five-word shingles.

    A row of one to four words has one hash, of all its words; a row without
    words has none.
    """
    hashes, before = words(data, offsets)
    n = len(hashes)
    sums = np.zeros(n, np.uint64)
    for place, factor in enumerate(_PLACES):
        sums[:n - place] += hashes[place:] * factor if place < n else np.uint64(0)
    full = mix(sums).view(np.int64)
    for a, b in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(full[a:b - SHINGLE_WORDS + 1])
        else:
            short = (hashes[a:b] * _PLACES[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            yield mix(np.array([short] * (b > a), np.uint64)).view(np.int64)
