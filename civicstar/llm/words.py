"""Vectorised word work on Arrow string columns: bytes, word hashes, shingle sets.

Everything works on the UTF-8 bytes of a slice of documents at once. Words are runs
of non-white-space bytes (0x20 and 0x09-0x0D separate them); A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xFF51AFD7ED558CCD)

# Bytes of text that one vectorised step works on; only memory depends on it.
SLICE_BYTES = 8_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * MIX
    return (x ^ (x >> np.uint64(29))) * BASE ^ (x >> np.uint64(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes.

    Yields (first row, end row, bytes, offsets of the rows in those bytes and their
    end). A text longer than the limit has a slice of its own. NULL reads as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        part = offsets[row:end + 1]
        yield row, end, values[part[0]:part[-1]], part - part[0]
        row = end


def word_hashes(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word in order, and for each row the number of its first word."""
    if not len(values):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~SPACE[values]
    fresh = np.ones(len(values), bool)
    fresh[1:] = ~inside[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(values)]] = True
    starts = np.flatnonzero(inside & fresh)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    used = np.flatnonzero(inside)
    first = np.searchsorted(used, starts)
    lengths = np.diff(np.append(first, len(used)))
    place = np.arange(len(used)) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max()), BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    hashes = np.add.reduceat(BYTE_VALUES[LOWER[values[used]]] * powers[place], first)
    return mix(hashes + lengths.astype(np.uint64)), np.searchsorted(starts, offsets)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; fewer words make one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = mix(total * BASE + words[k:len(words) - size + 1 + k] + np.uint64(k + 1))
    return np.unique(total)
