"""Splitting and hashing the words of whole Arrow text columns with NumPy.

Word work inside tasks reads the UTF-8 buffer of a text column directly: words
are runs of bytes between white space, found and hashed for a whole batch at
once, so no Python object is made per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = _CODE.copy()
_LOWER[65:91] = _CODE[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, for hashes of any span from running sums."""
    return _powers(_BASE, n), _powers(_INVERSE, n)


@dataclass
class Words:
    """Words of a batch, in order: byte range, document (row of the batch) and hash."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    code: np.ndarray
    first: np.ndarray  # first word of each document, with one entry more than documents


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column, and the offset of each row in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    if not len(offsets):
        return whole[:0], np.zeros(1, np.int64)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool) -> np.ndarray:
    """64-bit hash of each byte span; spans are in order and do not overlap.

    A span's hash is its polynomial in the bytes' codes, taken from running
    sums over blocks of the buffer, so memory is bounded by the block (or by
    one longer word).
    """
    table, out, i = (_LOWER if lower else _CODE), np.empty(len(start), np.uint64), 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + _BLOCK, side="right")))
        a, b = int(start[i]), int(end[j - 1])
        up, down = (_UP, _DOWN) if b - a <= _BLOCK else (_powers(_BASE, b - a), _powers(_INVERSE, b - a))
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(table[data[a:b]] * up[: b - a], out=sums[1:])
        s = start[i:j] - a
        out[i:j] = (sums[end[i:j] - a] - sums[s]) * down[s]
        i = j
    return mix(out)


def split_words(column: pa.Array, lower: bool = False, space: np.ndarray = SPACE) -> Words:
    """Words of every text: runs of bytes that are not ``space``.

    ``lower`` hashes A-Z as a-z. A null or blank text has no words.
    """
    data, offsets = text_bytes(column)
    inside = ~space[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends = np.zeros(len(data) + 1, dtype=bool)
    ends[1:][inside] = True
    ends[:-1][inside & ~begins] = False
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(start, end, doc, hash_spans(data, start, end, lower), first)


def window_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive word hashes."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + codes[k : k + n]
    return mix(out)
