"""Numpy views of the text in Arrow batches, shared by the text operators.

A batch is cut at row boundaries into pieces of a few megabytes, so that the
arrays derived from a piece stay small whatever the batch size.  One row is
never cut: a longer text makes a piece of its own, whose bytes are then hashed
and counted a block at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column and its row offsets; null counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterable[pa.RecordBatch], column: str,
           size: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in pieces of at most ``size`` text bytes, each with its bytes and offsets."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = column_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for the byte values in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


# Everything but ASCII white space belongs to a word.
NOT_SPACE = ~byte_class((0x09, 0x0D), (0x20, 0x20))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal true runs of ``inside``; a run ends with its row."""
    filled = offsets[:-1][np.diff(offsets) > 0]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[filled] = inside[filled]
    stops[:-1] &= ~inside[1:]
    last = np.append(filled[1:], len(inside))[:len(filled)] - 1
    stops[last] = inside[last]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def per_row(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the ascending ``positions`` lie in each row."""
    return np.diff(np.searchsorted(positions, offsets))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two neighbouring bounds."""
    found = np.zeros(len(bounds) - 1, np.int64)
    filled = np.diff(bounds) > 0
    if filled.any():
        found[filled] = np.add.reduceat(values[:bounds[-1]], bounds[:-1][filled], dtype=np.int64)
    return found


def mix(value: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash."""
    value = value ^ (value >> np.uint64(32))
    value = value * np.uint64(0xD6E8FEB86659FD93)
    value ^= value >> np.uint64(32)
    value *= np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


class SliceHashes:
    """64-bit hashes of any slice of a sequence, in constant time a slice.

    A polynomial over the sequence is summed once; as its base is odd it has an
    inverse modulo 2**64, which moves each slice's sum to a common origin.
    """

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        size = len(values) + 1
        if len(SliceHashes._powers) < size:
            for name, base in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(SliceHashes, name, np.cumprod(factors, dtype=np.uint64))
        terms = values.astype(np.uint64) + np.uint64(1)
        terms *= SliceHashes._powers[:len(values)]
        self.prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def raw(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.prefix[ends] - self.prefix[starts]) * SliceHashes._inverses[starts]

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self.raw(starts, ends) + (ends - starts).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """The hash of every slice of ``length`` values, by start."""
        count = len(self.prefix) - length
        return mix((self.prefix[length:] - self.prefix[:count]) * SliceHashes._inverses[:count])


def slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int = PIECE_BYTES) -> np.ndarray:
    """The same as ``SliceHashes(values).of(starts, ends)``, in memory for ``size`` values and the slices.

    Starts and ends must ascend.  A slice may be longer than ``size``.
    """
    found, origin = np.zeros(len(starts), np.uint64), np.empty(len(starts), np.uint64)
    before = 0
    for first in range(0, len(values) + 1, size):
        block = SliceHashes(values[first:first + size])
        power = pow(int(_BASE), first, 1 << 64)
        prefix = block.prefix * np.uint64(power) + np.uint64(before)
        begun = slice(*np.searchsorted(starts, (first, first + size)))
        ended = slice(*np.searchsorted(ends, (first, first + size)))
        found[begun] -= prefix[starts[begun] - first]
        found[ended] += prefix[ends[ended] - first]
        origin[begun] = SliceHashes._inverses[starts[begun] - first] * np.uint64(pow(power, -1, 1 << 64))
        before = int(prefix[-1])
    return mix(found * origin + (ends - starts).astype(np.uint64))


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``data`` as a binary column with the given row offsets."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def cut_between_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray,
                      size: int = PIECE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A piece as it is, or, if it is one text longer than ``size``, that text in parts that end between words.

    ``inside`` is the lookup table of the bytes that belong to a word.
    """
    start = 0
    while len(offsets) == 2 and len(data) - start > size:
        stop = start + size
        while stop < len(data) and inside[data[stop]]:
            gaps = np.flatnonzero(~inside[data[stop:stop + size]])
            stop += int(gaps[0]) if len(gaps) else min(size, len(data) - stop)
        yield data[start:stop], np.array([0, stop - start])
        start = stop
    yield data[start:], np.maximum(offsets - start, 0)
