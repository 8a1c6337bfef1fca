"""Draw documents that resemble a target text, by importance weights over word n-grams.

Single words and pairs of neighbouring words are hashed into buckets.  A bucket's
gain says how much more frequent it is in the target than in the documents, a
document's weight is the mean gain of its n-grams, and its score adds Gumbel noise
to the weight: taking the highest scores draws without replacement, in proportion
to the exponential of the weights.

Texts are read in batches: one regular expression finds the words of all texts
of a batch, pairs that would run from one document into the next are masked, and
the rest is counted by bucket.

Null and empty texts have no n-grams and weight 0.  The noise depends on the id and
the seed alone, so that reruns agree; rows with a null id share one draw.  Repeated
rows are drawn like any others.  Very long texts are counted block by block.  An
empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktally.llm.arrays import byte_class, cut_between_words, pieces
from clicktally.session import new_work_dir

BUCKETS = 10_000


# Digits, lower-case letters and every byte of a wider character; a sentinel ends each text.
_TOKEN = re.compile(rb"[0-9a-z\x80-\xff]+|\0")
_SENTINEL = b"\0"
_WORD_BYTES = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def _sentinels(tokens: list[bytes]) -> Iterator[int]:
    at = -1
    for _ in range(tokens.count(_SENTINEL)):
        at = tokens.index(_SENTINEL, at + 1)
        yield at


def feature_blocks(data: np.ndarray, offsets: np.ndarray, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The rows of all words, and the rows and buckets of all n-grams.

    A text that is longer than a piece comes in several blocks, whose first pair starts with the last word before.
    """
    before = b""
    for part, ends in cut_between_words(data, offsets, _WORD_BYTES):
        text = np.insert(np.where(part == 0, np.uint8(0x20), part), ends[1:], 0).tobytes().lower()
        tokens = _TOKEN.findall(text)
        if before:
            tokens.insert(0, before)
        sentinels = np.fromiter(_sentinels(tokens), np.int64)
        row = np.searchsorted(sentinels, np.arange(len(tokens)))
        word = np.ones(len(tokens), bool)
        word[sentinels] = False
        single = np.fromiter(map(crc32, tokens), np.uint32, len(tokens))
        # A pair's checksum goes on from that of its first word and a space.
        pair = np.fromiter(map(crc32, tokens[1:], _with_space(single[:-1]).tolist()), np.int64, len(tokens) - 1)
        joined = word[1:] & word[:-1] & (row[1:] == row[:-1])
        if before:
            word[0] = False
        yield row[word], np.append(row[word], row[1:][joined]), np.append(single[word].astype(np.int64), pair[joined]) % buckets
        before = tokens[-2] if len(tokens) > 1 and word[-2] else before


def _with_space(checksums: np.ndarray) -> np.ndarray:
    """The checksums after one more byte, a space."""
    inverted = ~checksums
    return ~(_AFTER_BYTE[(inverted ^ np.uint32(0x20)) & np.uint32(0xFF)] ^ (inverted >> np.uint32(8)))


# What each value of the lowest byte leaves of a checksum: the checksum of one byte, without the inversions.
_AFTER_BYTE = np.array([crc32(bytes([k ^ 0xFF])) ^ 0xFF000000 for k in range(256)], np.uint32)


def bucket_counts(texts: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall in each bucket."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, data, offsets in pieces(batches, "text"):
            for _, _, bucket in feature_blocks(data, offsets, buckets):
                total += np.bincount(bucket, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], names=["bucket", "n"])

    found = (texts.select(texts[text_column].cast("string").alias("text")).mapInArrow(run, "bucket int, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")))
    counts = np.zeros(buckets, np.int64)
    for row in found.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's share in the target over that in the raw text, rounded down."""
    all_raw, all_target, buckets = int(raw.sum()), int(target.sum()), len(raw)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_raw + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(raw.tolist(), target.tolist())], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down."""
    columns = docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
    counts = [T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")]
    schema = T.StructType([columns.schema["doc_id"], *counts])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches, "text"):
            n_words, n_features, total = np.zeros((3, rows.num_rows), np.int64)
            for word_row, row, bucket in feature_blocks(data, offsets, len(gains)):
                n_words += np.bincount(word_row, minlength=len(n_words))
                n_features += np.bincount(row, minlength=len(n_words))
                # Sums of whole numbers below 2**53 are exact.
                total += np.bincount(row, gains[bucket], len(n_words)).astype(np.int64)
            weight = total // np.maximum(n_features, 1)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, (n_words, n_features, weight))], names=schema.names)

    return columns.mapInArrow(run, schema)


def draw(weights: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Add ``score`` and ``rank`` to the weights: the best ``percent`` of the documents with ``least_words``.

    ``rank`` counts from 1, is null for documents that are not drawn, and prefers the
    smaller id among equal scores.  Scores are whole numbers in a range set by the
    gains and 32-bit noise, whatever the number of documents.  How many documents
    are above each score is therefore a small table, and only documents of equal score
    are sorted among themselves.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    scored = weights.withColumn("score", F.col("weight") + F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))))
    path = new_work_dir(weights.sparkSession, "importance-scores")
    scored.write.parquet(path)
    scored = weights.sparkSession.read.schema(scored.schema).parquet(path).withColumn("eligible", F.col("n_words") >= least_words)

    by_score = scored.where("eligible").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = by_score.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"),
                             F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn")).where("above < drawn")
    equal = Window.partitionBy("score", "eligible").orderBy(F.asc_nulls_last("doc_id"), "n_features", "n_words")
    place = F.col("above") + F.row_number().over(equal)
    return (scored.join(levels, "score", "left")
            .select("doc_id", "n_words", "n_features", "weight", "score",
                    F.when(F.col("eligible") & (place <= F.col("drawn")), place).alias("rank")))
