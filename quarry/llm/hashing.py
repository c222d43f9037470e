"""Vectorised word hashing of Arrow string columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z are lower-cased. Words get 64-bit hashes that do
not depend on where the word stands, so equal words meet wherever they occur.
Texts are worked off in slices of bounded size; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


def _separators() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[9:14] = table[32] = True
    return table


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Rolling:
    """Hashes of any spans of a byte array from one running sum."""

    def __init__(self) -> None:
        self._up = powers(_BASE, 1)
        self._down = powers(_INVERSE, 1)

    def spans(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self._up) <= len(values):
            self._up = powers(_BASE, len(values) + 1)
            self._down = powers(_INVERSE, len(values) + 1)
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.multiply(values, self._up[:len(values)], out=sums[1:])
        np.cumsum(sums[1:], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._down[starts])


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``slice_bytes``.

    Yields the first row of the run, its bytes, and the byte offsets of its
    texts. NULL texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + n + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        last = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        last = min(n, max(last, row + 1))
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


class Words:
    """Word spans and hashes of the texts in one slice.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``.
    """

    _separator = _separators()
    _value = _byte_values()

    def __init__(self, data: np.ndarray, offsets: np.ndarray, rolling: Rolling) -> None:
        inside = ~self._separator[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = offsets[:-1] < offsets[1:]
        at, to = offsets[:-1][filled], offsets[1:][filled] - 1
        first[at] = inside[at]
        last[to] = inside[to]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.hashes = rolling.spans(self._value[data], self.starts, self.ends)


def combine(hashes: np.ndarray, positions: tuple[int, ...], n: int, seed: int = 0) -> np.ndarray:
    """One hash for each of the first ``n`` places from the words at the given
    positions after it."""
    total = np.full(n, np.uint64((seed * _INVERSE) % (1 << 64)), dtype=np.uint64)
    for k, p in enumerate(positions):
        total += hashes[p:p + n] * np.uint64(pow(_BASE, 2 * k + 3, 1 << 64))
    return mix(total)


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    n = max(0, len(words.hashes) - width + 1)
    runs = combine(words.hashes, tuple(range(width)), n)
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if b - a >= width:
            yield np.unique(runs[a:b - width + 1])
        elif b > a:
            yield combine(words.hashes[a:b], tuple(range(b - a)), 1, seed=b - a)
        else:
            yield runs[:0]
