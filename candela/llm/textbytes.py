"""Vectorised hashing of UTF-8 text held in Arrow columns.

Texts are read straight from the Arrow buffers as bytes, so no Python string is
built.  Hashes are polynomials over 64-bit byte codes, taken from running sums:
the hash of any stretch of bytes costs one subtraction and one product.  Equal
bytes always give equal hashes, in every process and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
PIECE = 1 << 20

_STEP = 0x9E3779B97F4A7C15
_UNSTEP = pow(_STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; distinct values stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
LOWER_CODES = CODES[LOWER]


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _STEP, np.uint64), np.full(n, _UNSTEP, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base and of its inverse, ``n`` at least."""
    return _powers(max(PIECE + 1024, 1 << (n - 1).bit_length()))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and its rows' offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    text = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return text[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int = 2 * PIECE) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``most`` bytes each, one row at least."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


def words(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of bytes other than ASCII white space, and each
    row's first word (one more entry than rows).  No word crosses a row's end."""
    solid = np.empty(len(text) + 1, bool)
    np.logical_not(SPACE[text], out=solid[:-1])
    solid[-1] = False
    first = solid[:-1].copy()
    first[1:] &= ~solid[:-2]
    cuts = offsets[:-1][np.diff(offsets) > 0]
    first[cuts] = solid[cuts]
    starts = np.flatnonzero(first)
    last = solid[:-1] & ~solid[1:]
    cuts = cuts[cuts > 0] - 1
    last[cuts] = solid[cuts]
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = LOWER_CODES) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes; by default A-Z and a-z count as the same.

    Neither starts nor ends may fall from one stretch to the next.
    """
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        at = int(starts[i])
        k = max(i + 1, int(np.searchsorted(ends, at + PIECE, "right")))
        size = int(ends[k - 1]) - at
        up, down = powers(size + 1)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[text[at:at + size]] * up[:size], out=total[1:])
        out[i:k] = (total[ends[i:k] - at] - total[starts[i:k] - at]) * down[starts[i:k] - at]
        i = k
    return mix(out)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its runs of ``size`` words.

    A row with fewer words gives the hash of its whole sequence, and one
    without words gives none.
    """
    runs = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        runs = (runs + hashes[k:k + len(runs)]) * np.uint64(_STEP)
    runs = mix(runs)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            own = np.sort(runs[a:b - size + 1])
            if len(own) > 1:
                own = own[np.concatenate(([True], own[1:] != own[:-1]))]
            yield own
        elif b > a:
            own = np.full(1, b - a, np.uint64)
            for k in range(a, b):
                own = (own + hashes[k:k + 1]) * np.uint64(_STEP)
            yield mix(own)
        else:
            yield runs[:0]


def windows(text: np.ndarray, size: int, codes: np.ndarray = CODES) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each position that has as many."""
    n = len(text) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(n, np.uint64)
    for at in range(0, n, PIECE):
        k = min(PIECE, n - at)
        up, down = powers(k + size)
        total = np.zeros(k + size, np.uint64)
        np.cumsum(codes[text[at:at + k + size - 1]] * up[:k + size - 1], out=total[1:])
        out[at:at + k] = (total[size:] - total[:k]) * down[:k]
    return mix(out)
