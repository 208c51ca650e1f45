"""Vectorised word splitting and hashing over Arrow text columns.

A word is a run of ASCII letters, digits and non-ASCII characters; ``A-Z`` count
as ``a-z``. In UTF-8 every byte of a non-ASCII character is above 0x7F, so the
split works on bytes and whole columns are handled by a few NumPy passes. Words
are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; bounds the temporary arrays whatever the text length.
HASH_BLOCK = 1 << 20

FOLD = np.zeros(256, np.uint8)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    FOLD[_first:_last + 1] = np.arange(_first, _last + 1)
FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)

_random = np.random.default_rng(20230607)
_BYTE_CODE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of several texts: hash, byte range, and the index of each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables = (_powers(_BASE, HASH_BLOCK + 1), _powers(_BASE_INVERSE, HASH_BLOCK + 1))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each text's offsets in them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = 1 << 21, max_rows: int = 4000) -> Iterator[pa.RecordBatch]:
    """Cut batches into row slices of about ``max_bytes`` of text (one row at least)."""
    for batch in batches:
        sizes = text_bytes(batch.column(column))[1]
        row = 0
        while row < batch.num_rows:
            stop = int(np.searchsorted(sizes, sizes[row] + max_bytes, side="right")) - 1
            stop = min(max(stop, row + 1), row + max_rows, batch.num_rows)
            yield batch.slice(row, stop - row)
            row = stop


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each ascending, non-empty span."""
    global _tables
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + HASH_BLOCK, side="right")))
        size = int(ends[last - 1] - base)
        if size >= len(_tables[0]):
            _tables = (_powers(_BASE, size + 1), _powers(_BASE_INVERSE, size + 1))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_CODE[data[base:base + size]] * _tables[0][:size], out=sums[1:])
        s, e = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[e] - sums[s]) * _tables[1][s]
        first = last
    return mix(out)


def split_words(column: pa.Array) -> Words:
    """All words of a text column."""
    data, bounds = text_bytes(column)
    folded = FOLD[data]
    inside = folded != 0
    # A text's first and last byte also end words, since texts follow each other without a gap.
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[edges - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(span_hashes(folded, starts, ends), starts, ends, np.searchsorted(starts, bounds))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive word hashes, by first word (runs may cross texts)."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for i in range(1, length):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += words[i:i + n]
    return mix(out)


def run_starts(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of the runs of ``length`` words that lie within one text, and each run's text.

    A text of fewer words, but not none, has no run here.
    """
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    shift = bounds[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1]))
    return np.arange(len(owner)) + shift[owner], owner
