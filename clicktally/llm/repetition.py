"""Quality rules on how much a text repeats itself.

The words of a text are sorted by suffix, and the common prefixes of
neighbours in that order give, for each word, the longest passage from there
on that also starts elsewhere in the text (the deepest common-prefix interval
that holds the suffix).  The union of these spans is the text's repeated part.
A text is kept if that part and the longest single repeat are limited.

Null and empty texts have no words and are not kept.  Equal texts get equal
values; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clicktally.llm.arrays import NOT_SPACE, PIECE_BYTES, SliceHashes, byte_class, mix, per_row, pieces, runs, slice_hashes, sums

_SYMBOLS = byte_class(*((ord(c), ord(c)) for c in "#*$%&|<>"))
_PACKED = 1 << 21

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_covered_words", "longest_repeat")


@dataclass(frozen=True)
class RepetitionLimits:
    """Repeats shorter than ``min_repeat`` words count as ordinary language."""

    min_words: int = 50
    max_repeat_share: float = 0.5
    min_repeat: int = 8
    max_covered: float = 0.3
    max_longest: float = 0.25


def _sorted_by(major: np.ndarray, minor: np.ndarray, size: int) -> np.ndarray:
    """The order by (major, minor), both below ``size`` + 1."""
    if size + 1 < _PACKED:
        packed = (major << 42) | (minor << 21) | np.arange(len(major))
        packed.sort()
        return packed & (_PACKED - 1)
    return np.lexsort((minor, major))


def suffix_order(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions sorted by the symbols from there to their text's end.

    ``symbols`` are below their number and never shared by two texts.  Ranks by
    the first h symbols give those by 2h; only suffixes that still tie are sorted again.
    """
    size = len(symbols)
    order = _sorted_by(symbols, np.zeros(size, np.int64), size)
    head = np.ones(size, bool)
    head[1:] = np.diff(symbols[order]) != 0
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(size), 0))
    step = 1
    while True:
        tied = np.flatnonzero(~(head & np.append(head[1:], True)))
        if not len(tied):
            return order
        at = order[tied]
        after = at + step
        major = rank[at]
        minor = np.where(after < ends[at], rank[np.minimum(after, size - 1)] + 1, 0)
        sub = _sorted_by(major, minor, size)
        at, major, minor = at[sub], major[sub], minor[sub]
        order[tied] = at
        head[tied[1:]] = (np.diff(major) != 0) | (np.diff(minor) != 0)
        rank[at] = np.maximum.accumulate(np.where(head[tied], tied, 0))
        step *= 2


def _common_prefix(hashes: SliceHashes, left: np.ndarray, right: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many symbols each two suffixes have in common, by halving steps."""
    room = np.minimum(ends[left] - left, ends[right] - right)
    common = np.zeros(len(left), np.int64)
    step = 1 << int(room.max(initial=1)).bit_length()
    while step:
        some = np.flatnonzero(common + step <= room)
        a, b, n = left[some], right[some], common[some]
        same = hashes.raw(a + n, a + n + step) == hashes.raw(b + n, b + n + step)
        common[some[same]] += step
        step //= 2
    return common


def longest_repeats(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest sequence from there that also starts elsewhere."""
    found = np.zeros(len(symbols), np.int64)
    if len(symbols) < 2:
        return found
    order = suffix_order(symbols, ends)
    left, right = order[:-1], order[1:]
    pair = np.flatnonzero(symbols[left] == symbols[right])
    hashes = SliceHashes(symbols)
    for first in range(0, len(pair), PIECE_BYTES):
        part = pair[first:first + PIECE_BYTES]
        common = _common_prefix(hashes, left[part], right[part], ends)
        np.maximum.at(found, left[part], common)
        np.maximum.at(found, right[part], common)
    return found


def _covered(length: np.ndarray) -> np.ndarray:
    """Whether each position lies in the span of ``length`` from any position up to it."""
    reach = np.maximum.accumulate(np.arange(len(length)) + length)
    return reach > np.arange(len(length))


def measure(data: np.ndarray, offsets: np.ndarray, min_repeat: int) -> dict[str, np.ndarray]:
    """The values of :data:`MEASURES` for each text of a piece."""
    starts, ends = runs(NOT_SPACE[data], offsets)
    n_words = per_row(starts, offsets)
    bounds = np.concatenate([[0], np.cumsum(n_words)])
    text = np.repeat(np.arange(len(n_words)), n_words)
    _, symbols = np.unique(mix(slice_hashes(data, starts, ends) + text.astype(np.uint64)), return_inverse=True)
    repeat = longest_repeats(symbols, bounds[text + 1])

    line_starts, line_ends = runs(data != 0x0A, offsets)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    lines = per_row(line_starts, offsets)
    line_text = np.repeat(np.arange(len(lines)), lines)
    _, first = np.unique(mix(slice_hashes(data, line_starts, line_ends) + line_text.astype(np.uint64)), return_index=True)

    character = (data & 0xC0) != 0x80
    return {
        "n_words": n_words,
        "word_chars": sums(character & NOT_SPACE[data], offsets),
        "n_symbols": sums(_SYMBOLS[data], offsets),
        "n_dup_lines": lines - np.bincount(line_text[first], minlength=len(lines)),
        "n_repeat_words": sums(_covered(np.where(repeat >= 3, 3, 0)), bounds),
        "n_covered_words": sums(_covered(np.where(repeat >= min_repeat, repeat, 0)), bounds),
        "longest_repeat": np.maximum.reduceat(np.append(repeat, 0), bounds[:-1]) * (n_words > 0),
    }


def verdicts(found: dict[str, np.ndarray], limits: RepetitionLimits) -> tuple[np.ndarray, np.ndarray]:
    """Whether each text fails the base rules, and whether it is kept."""
    words = found["n_words"]
    failed = (words < limits.min_words) | (found["n_repeat_words"] > limits.max_repeat_share * words)
    long_repeat = np.maximum(limits.min_repeat, limits.max_longest * words)
    clean = (found["n_covered_words"] <= limits.max_covered * words) & (found["longest_repeat"] <= long_repeat)
    return failed, clean & ~failed


def repetition_measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """One row per text: its id, the counts of :data:`MEASURES`, ``base_failed`` and ``kept``."""
    key = docs.schema[id_column]
    schema = T.StructType([T.StructField("doc_id", key.dataType)]
                          + [T.StructField(name, T.LongType()) for name in MEASURES]
                          + [T.StructField(name, T.BooleanType()) for name in ("base_failed", "kept")])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches, "text"):
            found = measure(data, offsets, limits.min_repeat)
            failed, kept = verdicts(found, limits)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(found[name], pa.int64()) for name in MEASURES),
                 pa.array(failed), pa.array(kept)],
                names=schema.names)

    columns = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
    return columns.mapInArrow(run, schema)


def keep_unrepetitive(docs: DataFrame, text_column: str = "text",
                      limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """The rows whose text is kept, with all their columns."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches, text_column):
            _, kept = verdicts(measure(data, offsets, limits.min_repeat), limits)
            yield rows.filter(pa.array(kept))

    return docs.mapInArrow(run, docs.schema)
