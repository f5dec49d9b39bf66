"""Vectorised 64-bit hashes of the words and word shingles of a text column.

A word's hash is a polynomial over its bytes, taken from one running sum over
the whole column, so the cost per word does not depend on Python.  Two of N
different words or shingles collide with a chance of about N * N / 2**65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
ROW_GROUP_BYTES = 8 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value."""
    x = x + _U64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def byte_flags(breaks: bytes) -> np.ndarray:
    """True for each byte value that belongs to a word, False for ``breaks``."""
    inside = np.ones(256, dtype=bool)
    inside[list(breaks)] = False
    return inside


#: Words are runs of bytes other than the space and the control spaces.
NOT_SPACE = byte_flags(b" \t\n\x0b\x0c\r")
#: A value for each byte; A-Z share those of a-z.
_FOLDED = np.arange(256, dtype=_U64)
_FOLDED[65:91] += _U64(32)
_FOLDED = mix(_FOLDED)

_powers = np.ones(1, dtype=_U64)
_inverses = np.ones(1, dtype=_U64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + 1)
        steps = np.full(size, _BASE, dtype=_U64)
        steps[0] = 1
        _powers = np.cumprod(steps)
        steps = np.full(size, pow(_BASE, -1, 1 << 64), dtype=_U64)
        steps[0] = 1
        _inverses = np.cumprod(steps)
    return _powers, _inverses


def row_groups(batch: pa.RecordBatch, column: str, limit: int = ROW_GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of ``column`` (one row at least).

    The column holds texts or lists of numbers.
    """
    values = batch.column(column)
    sizes = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
    width = values.type.value_type.byte_width if pa.types.is_list(values.type) else 1
    bounds = np.concatenate([[0], np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False) * width)])
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows and the bounds of each row's part; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[bounds[0]: bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end byte of each run of word bytes; no run crosses a row's bound."""
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = inside[data]
    first, last = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    first[inner] = word[1:-1][inner]
    last[inner - 1] = word[1:-1][inner - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span; spans are in order and don't overlap."""
    out = np.empty(len(starts), dtype=_U64)
    at = 0
    while at < len(starts):
        low = starts[at]
        stop = max(int(np.searchsorted(ends, low + BLOCK_BYTES, side="right")), at + 1)
        high = ends[stop - 1]
        powers, inverses = _power_tables(int(high - low) + 1)
        sums = np.zeros(high - low + 1, dtype=_U64)
        np.cumsum(_FOLDED[data[low:high]] * powers[: high - low], out=sums[1:])
        a, b = starts[at:stop] - low, ends[at:stop] - low
        out[at:stop] = (sums[b] - sums[a]) * inverses[a]
        at = stop
    return mix(out)


def word_hashes(column: pa.Array, inside: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column and, per row, the bounds of its words.

    A-Z count as a-z.
    """
    data, bounds = text_bytes(column)
    starts, ends = word_spans(data, bounds, inside)
    return span_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def combine(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring hashes."""
    total = np.zeros(max(0, len(hashes) - size + 1), dtype=_U64)
    for i in range(size):
        total = total * _U64(_BASE) + hashes[i: i + len(total)]
    return mix(total + _U64(size))


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each row's distinct word shingles as sorted hashes.

    A row with fewer than ``size`` words has its whole word sequence as its one
    shingle; a row without words has none.
    """
    words, bounds = word_hashes(column)
    shingles = combine(words, size)
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if stop - start >= size:
            yield np.unique(shingles[start: stop - size + 1])
        else:
            yield combine(words[start:stop], stop - start) if stop > start else shingles[:0]
