"""Patched frame-of-reference coding of unsigned integers, in blocks of 128.

A block stores its values less their minimum, at the bit width that holds nine
tenths of them; the rest are patches, kept whole in a list.  The widths and an
index of block starts come first, so single blocks can be read.

Layout, little-endian: value count, block count and patch count (3 x u32); per
block the minimum (u32), the start in 8-byte words (u32) and the width (u8);
per patch the position (u32) and the value (u32); then the packed words.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128


def encode_frames(values: np.ndarray, percentile: float = 90) -> bytes:
    n = len(values)
    blocks = -(-n // BLOCK)
    rows = np.empty(blocks * BLOCK, np.uint32)
    rows[:n] = values
    rows[n:] = values[-1] if n else 0
    rows = rows.reshape(blocks, BLOCK)
    low = rows.min(axis=1) if blocks else np.zeros(0, np.uint32)
    rest = rows - low[:, None]
    rank = min(BLOCK - 1, int(BLOCK * percentile / 100))
    width = np.ceil(np.log2(np.partition(rest, rank, axis=1)[:, rank].astype(np.float64) + 1)).astype(np.uint8)
    starts = np.concatenate(([0], np.cumsum(2 * width.astype(np.int64))))
    words, patches = np.zeros(starts[-1], "<u8"), []
    for w in np.unique(width).tolist():
        own = np.flatnonzero(width == w)
        part = rest[own].astype(np.uint64)
        over = part >> np.uint64(w) > 0
        patches.append((own[:, None] * BLOCK + np.arange(BLOCK))[over])
        part[over] = 0
        lanes, out = np.ascontiguousarray(part.T), np.zeros((2 * w, len(own)), np.uint64)
        for k in range(BLOCK if w else 0):
            at, shift = divmod(k * w, 64)
            out[at] |= lanes[k] << np.uint64(shift)
            if shift + w > 64:
                out[at + 1] |= lanes[k] >> np.uint64(64 - shift)
        words[starts[own][:, None] + np.arange(2 * w)] = out.T
    found = np.sort(np.concatenate(patches)) if patches else np.zeros(0, np.int64)
    found = found[found < n]
    return b"".join([np.array([n, blocks, len(found)], "<u4").tobytes(), low.astype("<u4").tobytes(),
                     starts[:-1].astype("<u4").tobytes(), width.tobytes(), found.astype("<u4").tobytes(),
                     rows.ravel()[found].astype("<u4").tobytes(), words.tobytes()])


def decode_frames(data: bytes | memoryview) -> np.ndarray:
    n, blocks, patches = np.frombuffer(data, "<u4", 3).tolist()
    at, parts = 12, []
    for kind, count in (("<u4", blocks), ("<u4", blocks), ("u1", blocks), ("<u4", patches), ("<u4", patches)):
        parts.append(np.frombuffer(data, kind, count, at))
        at += parts[-1].nbytes
    low, starts, width, places, whole = parts
    words = np.frombuffer(data, "<u8", (len(data) - at) // 8, at)
    rows = np.empty((blocks, BLOCK), np.uint32)
    for w in np.unique(width).tolist():
        own = np.flatnonzero(width == w)
        lanes = np.zeros((BLOCK, len(own)), np.uint64)
        packed = np.ascontiguousarray(words[starts[own].astype(np.int64)[:, None] + np.arange(2 * w)].T)
        for k in range(BLOCK if w else 0):
            first, shift = divmod(k * w, 64)
            lanes[k] = packed[first] >> np.uint64(shift)
            if shift + w > 64:
                lanes[k] |= packed[first + 1] << np.uint64(64 - shift)
        rows[own] = (lanes & np.uint64((1 << w) - 1)).T.astype(np.uint32) + low[own][:, None]
    out = rows.ravel()[:n]
    out[places] = whole
    return out
