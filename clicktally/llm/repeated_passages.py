"""Remove passages that occur more than once anywhere in a corpus.

Every byte covered by a string of ``length`` bytes that also starts elsewhere is
removed.  Strings that are equal must meet, so each is keyed by the least hash of
the short grams inside it.  Neighbouring strings mostly share that gram and travel
together as one slice of text.  A slice whose gram occurs once holds no repeat.  All
others are joined by gram, their suffixes sorted in two stages, and common prefixes of
neighbours in that order show which strings repeat.  Of equal slices two are sorted,
each with the text of its own document; further copies get what those two show.

The slices of a gram with more than ``_GROUP_BYTES`` are cut again by a second gram before
they meet, which spreads them over the cluster.  Should a part of them still be as
large, its strings are spread by a hash of their own and counted.

Texts are told apart by a 64-bit hash of their content; equal texts share their
result.  Null and empty texts have no bytes; texts below ``length`` bytes stay whole.
Very long texts are cut into slices, and those gathered, a part at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktally.llm.arrays import PIECE_BYTES, SliceHashes, binary_column, column_bytes, mix, pieces
from clicktally.llm.suffix_array import share_prefix, suffix_order
from clicktally.session import new_work_dir

LENGTH = 200
_GRAM = 24
_SORTED_BYTES = 1_000_000
_GROUP_BYTES = 2_000_000

_SLICES = "text_id long, start int, strings int, gram long, slice long, inner boolean"
_SPANS = "text_id long, start int, end int"


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def slices_of(data: np.ndarray, offsets: np.ndarray, length: int, order: int = 0) -> tuple[np.ndarray, ...]:
    """Slices of a piece: text, first string, number of strings, gram, hash, and whether one may repeat within.

    ``order`` picks another hash, and so other grams, to cut by.
    """
    hashes = SliceHashes(data)
    grams = hashes.windows(_GRAM)
    if order:
        grams = mix(grams + np.uint64(order))
    least = _least_ahead(grams, length - _GRAM + 1)
    sizes = np.diff(offsets)
    whole = np.zeros(len(least) + 1, bool)
    for begin, end in zip(offsets[:-1][sizes >= length], offsets[1:][sizes >= length]):
        whole[begin:end - length + 1] = True
    whole = whole[:-1]
    # The least gram leaves the string at its front, yet the next one has an equal gram: it occurs twice.
    again = np.append((grams[:len(least) - 1] == least[:-1]) & (least[1:] == least[:-1]), False)
    change = np.append(True, (least[1:] != least[:-1]) | ~whole[:-1])
    change[offsets[:-1][sizes >= length]] = True
    starts = np.flatnonzero(change & whole)
    text = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(least)), offsets[text + 1] - length + 1)
    inner = np.concatenate([[0], np.cumsum(again)])
    return (text, starts - offsets[text], ends - starts, least[starts], hashes.of(starts, ends + length - 1),
            inner[ends - 1] > inner[starts])


def _cut(length: int, size: int = PIECE_BYTES):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches, "text", size):
            # Only a text longer than a piece has more than one part; each string starts in one of them.
            for first in range(0, len(data) - length + 1, size):
                part = data[first:first + size + length - 1]
                text, start, strings, gram, slice_hash, inner = slices_of(part, np.minimum(offsets, len(part)), length)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("text_id").take(pa.array(text)), pa.array(start + first, pa.int32()), pa.array(strings, pa.int32()),
                     pa.array(gram.view(np.int64)), pa.array(slice_hash.view(np.int64)), pa.array(inner)],
                    names=["text_id", "start", "strings", "gram", "slice", "inner"])

    return run


def _sort_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of slices sorted by gram and hash, keep those that may repeat.

    ``chosen`` marks those to be compared: the first two of a kind, or the only one, if
    the gram has other kinds or the slice may repeat within.
    """
    carried = None
    batches = (batch for batch in batches if batch.num_rows)
    following = next(batches, None)
    while following is not None:
        batch, following = following, next(batches, None)
        gram, slice_hash, inner = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("gram", "slice", "inner"))
        after = following.slice(0, 1).to_pylist() if following is not None else []
        next_gram = np.append(gram[1:], after[0]["gram"] if after else gram[-1] + 1)
        next_slice = np.append(slice_hash[1:], after[0]["slice"] if after else 0)
        last_gram, last_slice, last_first = carried or (gram[0] - 1, 0, False)
        same_next, same_last = gram == next_gram, gram == np.append(last_gram, gram[:-1])
        twin_next = same_next & (slice_hash == next_slice)
        twin_last = same_last & (slice_hash == np.append(last_slice, slice_hash[:-1]))
        twin = twin_next | twin_last
        # Does another kind follow the last of each slice's kind?  If that is in the next batch, assume so.
        kind_ends = np.flatnonzero(~twin_next)
        others = np.append(same_next[kind_ends], True)[np.searchsorted(kind_ends, np.arange(len(gram)))]
        first = ~twin_last & (same_last | others | inner)
        # The second goes with the first: compared alone, it would seem to occur once.
        chosen = first | twin_last & np.append(last_first, first[:-1])
        carried = (gram[-1], slice_hash[-1], first[-1])
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in ("text_id", "start", "strings", "gram")), pa.array(chosen)],
            names=["text_id", "start", "strings", "gram", "chosen"]).filter(pa.array(twin | chosen))


def _gathered(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The bytes of ``data`` from each start on."""
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    return binary_column(data[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])], ends)


_TEXTS = "gram long, text_id long, start int, bytes binary"


def _text_of_slices(length: int):
    names = ["gram", "text_id", "start", "bytes"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = [None, None]
        for rows, data, offsets in pieces(batches, "text"):
            # Copies of a text stand together after the join.  The second one is needed where
            # a slice's equal is the same slice of a copy, later ones are not.
            ids = np.array([*before, *rows.column("text_id").to_pylist()], object)
            before = ids[-2:].tolist()
            copy = (ids[2:] == ids[1:-1]).astype(int) + ((ids[2:] == ids[1:-1]) & (ids[2:] == ids[:-2]))
            slices = rows.column("slices")
            row = np.repeat(np.arange(rows.num_rows), np.diff(slices.offsets.to_numpy()))
            inside = slices.flatten()
            start, strings, gram = (inside.field(n).to_numpy() for n in ("start", "strings", "gram"))
            twice, large = (inside.field(n).to_numpy(zero_copy_only=False) for n in ("twice", "large"))
            used = (copy[row] == 0) | (copy[row] == 1) & twice
            text_id = rows.column("text_id").to_numpy()
            part = np.cumsum(strings + length - 1, dtype=np.int64) // PIECE_BYTES * 2 + large
            for number in np.unique(part[used]):
                some, again = np.flatnonzero(used & (part == number)), number % 2
                texts = _gathered(data, offsets[row[some]] + start[some], strings[some] + length - 1)
                grams, owner, first = gram[some], some, start[some]
                if again:
                    bytes_, bounds = column_bytes(texts)
                    piece, at, count, second, *_ = slices_of(bytes_, bounds, length, order=1)
                    texts = _gathered(bytes_, bounds[piece] + at, count + length - 1)
                    grams = mix(grams[piece].view(np.uint64) ^ second).view(np.int64)
                    owner, first = some[piece], first[piece] + at
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams), pa.array(text_id[row[owner]]), pa.array(first, pa.int32()), texts], names=names)

    return run


def _repeated(rows: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Spans of the strings that repeat among slices, by their suffix order."""
    data, offsets = column_bytes(rows.column("bytes"))
    order = suffix_order(data, length)
    string = np.ones(len(data), bool)
    string[(offsets[1:, None] - np.arange(1, length)).reshape(-1)] = False
    order = order[string[order]]
    common = share_prefix(data, order[:-1], order[1:], length)
    found = np.zeros(len(data) + 1, np.int8)
    found[order[:-1][common]] = 1
    found[order[1:][common]] = 1
    edge = np.flatnonzero(np.diff(np.append(0, found))).reshape(-1, 2)
    slice_of = np.searchsorted(offsets, edge[:, 0], "right") - 1
    base = rows.column("start").to_numpy()[slice_of] - offsets[slice_of]
    return pa.RecordBatch.from_arrays(
        [rows.column("text_id").take(pa.array(slice_of)), pa.array(edge[:, 0] + base, pa.int32()),
         pa.array(edge[:, 1] + base + length - 1, pa.int32()), pa.nulls(len(edge), pa.int64())],
        names=["text_id", "start", "end", "string"])


def _strings(part: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Every string of some slices with its hash, for groups too large to sort in one task."""
    data, offsets = column_bytes(part.column("bytes"))
    counts = np.diff(offsets) - length + 1
    row = np.repeat(np.arange(part.num_rows), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = SliceHashes(data).of(offsets[row] + at, offsets[row] + at + length)
    start = part.column("start").to_numpy()[row] + at
    return pa.RecordBatch.from_arrays(
        [part.column("text_id").take(pa.array(row)), pa.array(start, pa.int32()), pa.array(start + length, pa.int32()),
         pa.array(hashes.view(np.int64))], names=["text_id", "start", "end", "string"])


def _parts(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows in parts of about ``_SORTED_BYTES``, cut between grams."""
    offsets = column_bytes(rows.column("bytes"))[1]
    cuts = np.append(np.flatnonzero(np.diff(rows.column("gram").to_numpy())) + 1, rows.num_rows)
    first = 0
    while first < rows.num_rows:
        full = np.searchsorted(offsets[cuts], offsets[first] + _SORTED_BYTES)
        last = int(cuts[min(full, len(cuts) - 1)])
        yield rows.slice(first, last - first)
        first = last


def _compare(length: int, group_bytes: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        spread = None
        for batch in batches:
            if spread is not None:
                more = int(np.searchsorted(batch.column("gram").to_numpy(), spread, "right"))
                yield _strings(batch.slice(0, more), length)
                batch = batch.slice(more)
            if not batch.num_rows:
                continue
            spread = None
            rows = pa.concat_batches([*held, batch])
            gram = rows.column("gram").to_numpy()
            last = int(np.searchsorted(gram, gram[-1]))
            yield from (_repeated(part, length) for part in _parts(rows.slice(0, last)))
            held = [rows.slice(last)]
            if column_bytes(held[0].column("bytes"))[1][-1] > group_bytes:
                yield _strings(held[0], length)
                held, spread = [], gram[-1]
        for rows in held:
            yield from (_repeated(part, length) for part in _parts(rows))

    return run


def repeated_spans(texts: DataFrame, length: int = LENGTH, group_bytes: int = _GROUP_BYTES) -> DataFrame:
    """Byte spans (``text_id``, ``start``, ``end``) of ``texts`` (``text_id``, ``text``) that repeat; they may overlap."""
    spark = texts.sparkSession
    found = new_work_dir(spark, "repeated-slices")
    (texts.mapInArrow(_cut(length), _SLICES).repartition("gram").sortWithinPartitions("gram", "slice")
     .mapInArrow(_sort_out, "text_id long, start int, strings int, gram long, chosen boolean")
     .write.parquet(found))
    slices = spark.read.parquet(found)
    further = slices.where("NOT chosen").select("text_id", "start", (F.col("start") + F.col("strings") + length - 1).alias("end"))

    chosen = slices.where("chosen")
    large = (chosen.groupBy("gram").agg(F.sum(F.col("strings") + length - 1).alias("bytes"))
             .where(F.col("bytes") > group_bytes).select("gram", F.lit(True).alias("large")))
    per_text = (chosen.join(large, "gram", "left").groupBy("text_id", "start")
                .agg(F.first("strings").alias("strings"), F.first("gram").alias("gram"),
                     F.first(F.coalesce("large", F.lit(False))).alias("large"), (F.count(F.lit(1)) > 1).alias("twice"))
                .groupBy("text_id").agg(F.collect_list(F.struct("start", "strings", "gram", "twice", "large")).alias("slices")))
    compared = new_work_dir(spark, "repeated-strings")
    (texts.join(per_text, "text_id").mapInArrow(_text_of_slices(length), _TEXTS)
     .repartition("gram").sortWithinPartitions("gram")
     .mapInArrow(_compare(length, group_bytes), f"{_SPANS}, string long").write.parquet(compared))
    strings = spark.read.parquet(compared)
    spread = strings.where("string IS NOT NULL")
    twice = spread.groupBy("string").count().where("count > 1").select("string")
    return (further.unionByName(strings.where("string IS NULL").select("text_id", "start", "end"))
            .unionByName(spread.join(twice, "string", "left_semi").select("text_id", "start", "end")))


def _keep(names: list[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches, "text"):
            spans = rows.column("spans").to_pylist()
            results: list[list] = [[], [], [], []]
            for at, own in enumerate(spans):
                text = data[offsets[at]:offsets[at + 1]].tobytes()
                kept, removed, count, reached = [], 0, 0, 0
                for span in own or ():
                    if span["start"] > reached or not count:
                        kept.append(text[reached:span["start"]])
                        count += 1
                        reached = span["start"]
                    removed += max(0, span["end"] - reached)
                    reached = max(reached, span["end"])
                kept.append(text[reached:])
                for column, value in zip(results, (len(text), removed, count, b"".join(kept))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(c, pa.int64()) for c in results[:3]), pa.array(results[3], pa.binary())], names=names)

    return run


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH,
                   group_bytes: int = _GROUP_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``.

    Bytes can end inside a character, so ``kept`` is binary.
    """
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    columns = docs.select(docs[id_column].alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_id"))
    spans = (repeated_spans(columns.select("text_id", "text"), length, group_bytes)
             .groupBy("text_id", "start").agg(F.max("end").alias("end"))
             .groupBy("text_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))
    schema = T.StructType([columns.schema["doc_id"], *(T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")),
                           T.StructField("kept", T.BinaryType())])
    return columns.join(spans, "text_id", "left").select("doc_id", "text", "spans").mapInArrow(_keep(schema.names), schema)
