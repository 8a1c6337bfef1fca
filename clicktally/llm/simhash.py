"""Near-duplicate groups by 64-bit SimHash fingerprints.

A fingerprint has the majority bit of the hashes of all word shingles of a
text.  Documents link if their fingerprints differ in at most ``radius`` bits,
and linked documents form a group.  Links are found with a covering family of
bit masks: every bit position gets a random vector of radius + 1 bits, and each
non-zero vector of that length gives a mask of the positions with an odd
product.  Whichever ``radius`` positions differ, some vector is orthogonal to
all of theirs, so its mask hides every difference and the two fingerprints meet
in that mask's table: no pair within the radius is missed.

A bucket of more than ``_FULL`` fingerprints is not compared but dealt out again
by the same masks over the bits that the bucket leaves free, which halves them
each time; as fingerprints are distinct, buckets soon are small enough.

Null and empty texts have fingerprint zero and are linked like any other.
Equal fingerprints are linked once, however many documents share them.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktally.llm.components import components
from clicktally.session import new_work_dir

SHINGLE_WORDS = 3
RADIUS = 3
_SEED = 42
_FULL = 1024


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text, as a signed integer."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for some in np.split(hashes, range(65536, len(hashes), 65536)):
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def covering_masks(bits: Iterable[int], radius: int, seed: int) -> list[int]:
    """Masks over the given bit positions, one of which hides any ``radius`` of them."""
    draw = random.Random(seed)
    vectors = {bit: draw.randrange(1 << (radius + 1)) for bit in bits}
    return [sum(1 << bit for bit, vector in vectors.items() if (vector & table).bit_count() % 2)
            for table in range(1, 1 << (radius + 1))]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _bucket_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A star around the least member for each group of linked fingerprints in one bucket."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius
    label = np.arange(len(prints))
    while True:
        new = np.where(near, label[None, :], len(prints)).min(1)
        new = new[new]
        if (new == label).all():
            break
        label = new
    member = np.flatnonzero(label != np.arange(len(prints)))
    return prints[member], prints[label[member]]


def _compare(radius: int):
    """Links within the buckets of sorted rows; fingerprints of full buckets are handed on."""

    def rows(a, b, path=None, mask=None):
        return pa.RecordBatch.from_arrays(
            [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)) if b is not None else pa.nulls(len(a), pa.int64()),
             pa.array([mask] * len(a), pa.int64()), pa.array([path] * len(a), pa.int64())],
            names=["a", "b", "mask", "path"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        last, count, handed_on = None, 0, False

        def finish():
            nonlocal held, count, handed_on
            prints = np.concatenate(held) if held else np.empty(0, np.uint64)
            held, count = [], 0
            if last is not None and (handed_on or len(prints) > _FULL):
                yield rows(prints, None, last[0], last[2])
            elif len(prints) > 1:
                yield rows(*_bucket_links(prints, radius))

        for batch in batches:
            path, value, mask, prints = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            prints = prints.view(np.uint64)
            edge = np.flatnonzero((np.diff(path) != 0) | (np.diff(value) != 0)) + 1
            starts, ends = np.append(0, edge), np.append(edge, len(path))
            pairs = np.flatnonzero(ends - starts == 2)
            pairs = pairs[(pairs > 0) & (pairs < len(starts) - 1)]
            a, b = prints[starts[pairs]], prints[starts[pairs] + 1]
            near = np.bitwise_count(a ^ b) <= radius
            if near.any():
                yield rows(a[near], b[near])
            slow = ends - starts > 2
            slow[[0, -1]] = True
            for k in np.flatnonzero(slow):
                start = starts[k]
                key = (int(path[start]), int(value[start]), int(mask[start]))
                if key != last:
                    yield from finish()
                    last, handed_on = key, False
                held.append(prints[start:ends[k]])
                count += int(ends[k] - start)
                if count > _FULL:
                    handed_on = True
                    yield from finish()
        yield from finish()

    return run


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``a`` within the radius.

    Each bucket gives a star for each of its groups, not all their pairs.
    """
    spark = prints.sparkSession
    schema = "a long, b long, mask long, path long"
    masks = [_signed(m) for m in covering_masks(range(64), radius, seed=1)]
    dealt = prints.select("a", F.lit(0).cast("long").alias("path"), F.explode(F.array(*map(F.lit, masks))).alias("mask"))
    found, depth = [], 1
    while True:
        keyed = dealt.select(F.xxhash64("path", "mask").alias("path"), F.col("a").bitwiseAND(F.col("mask")).alias("value"),
                             "mask", "a")
        out = new_work_dir(spark, "simhash-links")
        (keyed.repartition("path", "value").sortWithinPartitions("path", "value")
         .mapInArrow(_compare(radius), schema).write.parquet(out))
        written = spark.read.schema(schema).parquet(out)
        found.append(written.where("b IS NOT NULL").select("a", "b"))
        full = written.where("b IS NULL")
        if full.isEmpty():
            break
        depth += 1
        masks = [_signed(m) for m in covering_masks(range(64), radius, seed=depth)]
        dealt = full.select("a", "path", F.explode(F.array(*(F.col("mask").bitwiseOR(F.lit(m)) for m in masks))).alias("mask"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def _fingerprints(batch: pa.RecordBatch, column: str, shingle_words: int) -> pa.Array:
    texts = batch.column(column).cast(pa.large_binary())
    return pa.array((fingerprint(t.as_py() or b"", shingle_words) for t in texts), pa.int64())


def _grouped(docs: DataFrame, id_column: str, text_column: str, shingle_words: int, radius: int) -> DataFrame:
    """``near_duplicates`` with the ``root`` fingerprint of each group, which no other group has."""
    spark = docs.sparkSession
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_column].dataType), T.StructField("a", T.LongType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), _fingerprints(batch, "text", shingle_words)],
                                             names=["doc_id", "a"])

    out = new_work_dir(spark, "simhash-fingerprints")
    columns = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
    columns.mapInArrow(run, schema).write.parquet(out)
    stored = spark.read.schema(schema).parquet(out)
    classes = stored.groupBy("a").agg(F.min("doc_id").alias("least_id"))
    roots = components(fingerprint_links(classes.select("a"), radius))
    rooted = (classes.join(roots, classes["a"] == roots["node"], "left")
              .select("a", "least_id", F.coalesce("root", "a").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    members = rooted.join(groups, "root").select("a", "component_id", "root")
    return (stored.join(members, "a")
            .select("doc_id", F.lower(F.lpad(F.hex("a"), 16, "0")).alias("fingerprint"), "component_id", "root"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``, the least id of its group."""
    return _grouped(docs, id_column, text_column, shingle_words, radius).drop("root")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The document with the least id of each group, with all its columns; of equal rows, one."""
    found = _grouped(docs, id_column, text_column, shingle_words, radius)
    kept = (found.groupBy("root").agg(F.min(F.struct("doc_id", "fingerprint")).alias("first"))
            .select("first.doc_id", "first.fingerprint"))
    row = T.StructType([T.StructField("row", docs.schema), T.StructField("fingerprint", T.StringType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = _fingerprints(batch, text_column, shingle_words)
            text = pa.array((f"{p.as_py() & (1 << 64) - 1:016x}" for p in prints), pa.string())
            yield pa.RecordBatch.from_arrays([batch.to_struct_array(), text], names=["row", "fingerprint"])

    marked = docs.mapInArrow(run, row)
    return (marked.join(kept, (F.col(f"row.{id_column}").eqNullSafe(kept["doc_id"]))
                        & (marked["fingerprint"] == kept["fingerprint"]), "left_semi")
            .withColumn("id", F.col(f"row.{id_column}")).dropDuplicates(["id", "fingerprint"]).select("row.*"))
