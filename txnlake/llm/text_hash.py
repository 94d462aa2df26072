"""Vectorised hashing of words in a column of UTF-8 texts.

A text's words are its runs of bytes other than ASCII white space, with A-Z
lower-cased.  Words are hashed for many texts at once with numpy: every byte is
mapped to a random 64-bit number, multiplied by a power of an odd constant, and a
running sum gives the hash of any span as a difference.  Nothing is done per word
in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_M64 = (1 << 64) - 1

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(20240301).integers(1, _M64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.empty(n, np.uint64)
    out[0] = 1
    size = 1
    while size < n:
        step = np.uint64(pow(base, size, 1 << 64))
        more = min(size, n - size)
        out[size : size + more] = out[:more] * step
        size += more
    return out


_POWER = _powers(_BASE, 1 << 16)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), 1 << 16)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, so that low bits depend on high ones."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(table: np.ndarray, base: int, at: np.ndarray) -> np.ndarray:
    """``base ** at`` from a table of small powers and one of large steps."""
    low = table[at & 0xFFFF]
    high = at >> 16
    if not high.any():
        return low
    return low * _powers(pow(base, 1 << 16, 1 << 64), int(high.max()) + 1)[high]


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each text's (start, end) in them; null is empty."""
    column = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) else column
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, bytes, offsets from 0) of runs of texts of about ``size`` bytes."""
    data, offsets = texts(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of its text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    step = inside[1:] != inside[:-1]
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    cut = cut[inside[cut] & inside[cut + 1]]
    edges = np.flatnonzero(step)
    if len(cut):
        edges = np.sort(np.concatenate([edges, np.repeat(np.unique(cut), 2)]))
    start, end = edges[::2], edges[1::2]
    return start, end, np.searchsorted(offsets, start, "right") - 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, the index of its text, its start and its end."""
    start, end, text = words(data, offsets)
    if not len(start):
        return np.zeros(0, np.uint64), text, start, end
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power(_POWER, _BASE, np.arange(len(data))), out=total[1:])
    spans = (total[end] - total[start]) * _power(_INVERSE, pow(_BASE, -1, 1 << 64), start)
    return mix(spans + (end - start).astype(np.uint64)), text, start, end


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text as sorted 64-bit hashes, and each text's bounds in them.

    A text with fewer than ``width`` words has one shingle, its whole sequence; one
    without words has none.
    """
    n = len(offsets) - 1
    hashes, text, _, _ = word_hashes(data, offsets)
    bounds = np.searchsorted(text, np.arange(n + 1))
    count = np.diff(bounds)
    joined = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        part = hashes[k:] * np.uint64(pow(_BASE, 2 * k + 3, 1 << 64))
        joined[: len(part)] += part
    joined = mix(joined)
    keep = np.arange(len(hashes)) + width <= bounds[text + 1] if len(hashes) else np.zeros(0, bool)
    for i in np.flatnonzero((count > 0) & (count < width)):
        first = bounds[i]
        own = hashes[first : bounds[i + 1]] * _POWER[1 : count[i] + 1]
        joined[first] = mix(own.sum(dtype=np.uint64, keepdims=True) + np.uint64(count[i]))[0]
        keep[first] = True
    text, joined = text[keep], joined[keep]
    bounds = np.searchsorted(text, np.arange(n + 1))
    for i in range(n):
        joined[bounds[i] : bounds[i + 1]].sort()
    first = np.ones(len(text), bool)
    first[1:] = (text[1:] != text[:-1]) | (joined[1:] != joined[:-1])
    return joined[first], np.searchsorted(text[first], np.arange(n + 1))
