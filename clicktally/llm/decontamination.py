"""Find passages of benchmark items in training text with an FM-index.

Words are compared in lower case without signs.  Every ``window`` consecutive
words of an item are a phrase (a shorter item is one phrase).  Each batch of
documents is a shard with an FM-index of its own: its words are sorted by suffix,
the words before the suffixes form a wavelet tree, and all phrases are searched
at once from their last word backwards, two rank queries a word.  Positions come
from a sample of the suffix order, reached by walking backwards.  Spans of hits
merge into the spans to remove.

Only stretches whose neighbouring words also are neighbours in some phrase are
indexed; no phrase can lie anywhere else.  Items are taken in blocks of bounded
size, each against all documents.

Null and empty texts and items have no words.  Repeated documents are reported
once each, repeated items under each of their ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktally.llm.arrays import SliceHashes, byte_class, column_bytes, mix, per_row, pieces, runs, slice_hashes

WINDOW = 10
_BLOCK_BYTES = 4_000_000
_SAMPLED = 8

# Digits, letters and every byte of a wider character.
_WORD = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of all words."""
    starts, ends = runs(_WORD[data], offsets)
    return starts, ends, slice_hashes(_LOWER[data], starts, ends)


def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


@dataclass
class Phrases:
    """Distinct phrases as symbols from 1, and the items that hold each.

    The holders of phrase p are ``items[holders[first[p]:first[p + 1]]]``.
    """

    vocabulary: np.ndarray
    symbols: np.ndarray
    sizes: np.ndarray
    neighbours: np.ndarray
    items: np.ndarray
    holders: np.ndarray
    first: np.ndarray

    def held_by(self, phrases: np.ndarray) -> list[str]:
        """The ids of all items with one of the phrases, sorted."""
        return sorted({self.items[item] for p in phrases for item in self.holders[self.first[p]:self.first[p + 1]]})


def phrases_of(items: list[tuple[str, str | None]], window: int = WINDOW) -> Phrases:
    _, offsets = texts = column_bytes(pa.array([text for _, text in items], pa.string()))
    begins, _, hashes = _words(*texts)
    ends = np.cumsum(per_row(begins, offsets))
    vocabulary = np.unique(hashes)
    numbers = (np.searchsorted(vocabulary, hashes) + 1).astype(np.int32)
    item = np.repeat(np.arange(len(items)), np.diff(ends, prepend=0))
    # A window starts at each word that has enough after it, and at the first word of an item.
    at = np.arange(len(numbers))
    starts = np.flatnonzero((at + window <= ends[item]) | np.append(True, item[1:] != item[:-1])[:len(at)])
    sizes = np.minimum(window, ends[item[starts]] - starts)
    _, one, phrase = np.unique(SliceHashes(numbers).of(starts, starts + sizes), return_index=True, return_inverse=True)
    place = starts[one][:, None] + np.arange(window)
    symbols = np.where(np.arange(window) < sizes[one][:, None], np.append(numbers, 0)[np.minimum(place, len(numbers))], 0)
    held = np.unique(phrase * len(items) + item[starts])
    beside = item[1:] == item[:-1]
    neighbours = np.unique(_pairs(numbers[:-1][beside].astype(np.uint64), numbers[1:][beside].astype(np.uint64)))
    return Phrases(vocabulary, symbols, sizes[one], neighbours, np.array([name for name, _ in items], object),
                   held % max(1, len(items)), np.searchsorted(held // max(1, len(items)), np.arange(len(one) + 1)))


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions sorted by what follows them, by ranks of doubling length; only ties are sorted again."""
    size = len(text)
    order = np.argsort(text, kind="stable")
    head = np.append(True, np.diff(text[order]) != 0)
    rank = np.empty(size + 1, np.int64)
    rank[size] = -1
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(size), 0))
    step = 1
    while len(tied := np.flatnonzero(~(head & np.append(head[1:], True)))):
        at = order[tied]
        major, minor = rank[at], rank[np.minimum(at + step, size)]
        sub = np.lexsort((minor, major))
        at, major, minor = at[sub], major[sub], minor[sub]
        order[tied] = at
        head[tied[1:]] = (np.diff(major) != 0) | (np.diff(minor) != 0)
        rank[at] = np.maximum.accumulate(np.where(head[tied], tied, 0))
        step *= 2
    return order


class FMIndex:
    """Phrase search over a sequence of symbols that ends with zero; zero only separates."""

    def __init__(self, text: np.ndarray):
        order = _suffix_order(text)
        self.before = text[order - 1]
        self.depth = max(1, int(text.max(initial=0)).bit_length())
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1 << self.depth))])
        self.ones = []
        level = self.before
        for bit in range(self.depth - 1, -1, -1):
            set_bits = level >> bit & 1
            self.ones.append(np.concatenate([[0], np.cumsum(set_bits)]))
            level = np.concatenate([level[set_bits == 0], level[set_bits == 1]])
        # The first position after a separator is sampled too, so no walk crosses one.
        self.marked = np.flatnonzero((order % _SAMPLED == 0) | (self.before == 0))
        self.sample = order[self.marked]

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands before the first ``end`` suffixes."""
        low, high = np.zeros_like(end), end
        for bit, ones in zip(range(self.depth - 1, -1, -1), self.ones):
            zeros = len(ones) - 1 - ones[-1]
            right = symbol >> bit & 1 == 1
            low = np.where(right, zeros + ones[low], low - ones[low])
            high = np.where(right, zeros + ones[high], high - ones[high])
        return high - low

    def search(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before))
        for at in range(phrases.shape[1] - 1, -1, -1):
            some = np.flatnonzero((at < sizes) & (low < high))
            symbol = phrases[some, at]
            known = symbol < len(self.first) - 1
            high[some[~known]] = low[some[~known]]
            some, symbol = some[known], symbol[known]
            low[some] = self.first[symbol] + self.rank(symbol, low[some])
            high[some] = self.first[symbol] + self.rank(symbol, high[some])
        return low, high

    def locate(self, suffix: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by steps back to the nearest sampled one."""
        found, steps = np.full(len(suffix), -1), 0
        left = np.arange(len(suffix))
        while len(left):
            place = np.minimum(np.searchsorted(self.marked, suffix), len(self.marked) - 1)
            hit = self.marked[place] == suffix
            found[left[hit]] = self.sample[place[hit]] + steps
            left, suffix = left[~hit], suffix[~hit]
            symbol = self.before[suffix]
            suffix = self.first[symbol] + self.rank(symbol, suffix)
            steps += 1
        return found


def find_phrases(data: np.ndarray, offsets: np.ndarray, phrases: Phrases):
    """Word starts, ends, their bounds by text, and (first word, phrase) of every hit in a piece."""
    starts, ends, hashes = _words(data, offsets)
    counts = per_row(starts, offsets)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    nothing = np.empty(0, np.int64)
    if not len(phrases.sizes) or not len(starts):
        return starts, ends, bounds, nothing, nothing
    place = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    symbol = np.where(phrases.vocabulary[place] == hashes, place + 1, 0)
    joined = (symbol[:-1] > 0) & (symbol[1:] > 0)
    joined[bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(symbol))] - 1] = False
    candidate = np.flatnonzero(joined)
    pair = _pairs(symbol[candidate].astype(np.uint64), symbol[candidate + 1].astype(np.uint64))
    joined[candidate] = np.isin(pair, phrases.neighbours)
    # Stretches of joined words, at least as long as the shortest phrase.
    begins = np.flatnonzero((symbol > 0) & ~np.append(False, joined))
    stops = np.flatnonzero((symbol > 0) & ~np.append(joined, False)) + 1
    long_enough = stops - begins >= phrases.sizes.min()
    begins, sizes = begins[long_enough], (stops - begins)[long_enough]
    if not len(begins):
        return starts, ends, bounds, nothing, nothing
    # Each stretch is followed by a separator.
    first = np.cumsum(sizes + 1) - sizes - 1
    word = np.repeat(begins - first, sizes + 1) + np.arange((sizes + 1).sum())
    text = symbol[np.minimum(word, len(symbol) - 1)]
    text[first + sizes] = 0
    index = FMIndex(text)
    low, high = index.search(phrases.symbols, phrases.sizes)
    times = high - low
    suffix = np.repeat(low - (np.cumsum(times) - times), times) + np.arange(times.sum())
    return starts, ends, bounds, word[index.locate(suffix)], np.repeat(np.arange(len(times)), times)


_HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("first", "last", "start", "end")]))),
    T.StructField("items", T.ArrayType(T.StringType()))])


def _hits(batch: tuple[pa.RecordBatch, np.ndarray, np.ndarray], phrases: Phrases) -> list[dict]:
    """For each text: its number of words, merged spans (words and bytes) and items."""
    _, data, offsets = batch
    starts, ends, bounds, word, phrase = find_phrases(data, offsets, phrases)
    found = [{"n_words": int(n), "spans": [], "items": []} for n in np.diff(bounds)]
    text = np.searchsorted(bounds, word, "right") - 1
    for at in np.unique(text):
        own = text == at
        covered = np.zeros(bounds[at + 1] - bounds[at] + 2, np.int64)
        np.add.at(covered, word[own] - bounds[at] + 1, 1)
        np.add.at(covered, word[own] - bounds[at] + 1 + phrases.sizes[phrase[own]], -1)
        edge = np.flatnonzero(np.diff((np.cumsum(covered) > 0).astype(np.int8)))
        base, begin = bounds[at], offsets[at]
        found[at]["spans"] = [
            {"first": int(a), "last": int(b), "start": int(starts[base + a] - begin), "end": int(ends[base + b - 1] - begin)}
            for a, b in edge.reshape(-1, 2)]
        found[at]["items"] = phrases.held_by(np.unique(phrase[own]))
    return found


def _blocks(items: DataFrame, size: int) -> Iterator[list[tuple[str, str | None]]]:
    """The items in parts of about ``size`` bytes, by a hash of their id."""
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-total // size) or 1
    for block in range(count):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(count)) == block)
        yield [(row["item_id"], row["text"]) for row in part.orderBy("item_id").collect()]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   window: int = WINDOW, block_bytes: int = _BLOCK_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``spans``.

    A span gives its first word and the one after its last, and the bytes to remove.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string"))
    columns = (docs.select(docs[id_column].alias("doc_id"), docs[text_column].cast("string").alias("text"))
               .withColumn("text_md5", F.md5("text")))
    schema = T.StructType([columns.schema["doc_id"], columns.schema["text_md5"], *_HITS])
    spark = docs.sparkSession

    def against(block: list[tuple[str, str | None]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(phrases_of(block, window))

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches, "text"):
                found = _hits(piece, shared.value)
                yield pa.RecordBatch.from_arrays(
                    [piece[0].column("doc_id"), piece[0].column("text_md5"), pa.array([f["n_words"] for f in found], pa.int64()),
                     pa.array([f["spans"] for f in found], pa.list_(pa.struct([(n, pa.int64()) for n in ("first", "last", "start", "end")]))),
                     pa.array([f["items"] for f in found], pa.list_(pa.string()))], names=schema.names)

        return columns.mapInArrow(run, schema)

    parts = [against(block) for block in _blocks(items, block_bytes)]
    found = parts[0]
    if len(parts) > 1:
        # Ids may be null or repeated.  Rows with the same id and text have the same hits:
        # they are combined once and given as often as they came.
        copies = (F.count("*") / len(parts)).cast("int")
        found = (reduce(DataFrame.unionByName, parts).groupBy("doc_id", "text_md5")
                 .agg(F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"),
                      F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"), copies.alias("copies"))
                 .withColumn("spans", _merged(F.col("spans")))
                 .withColumn("copy", F.explode(F.array_repeat(F.lit(True), F.col("copies")))))
    size = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"])
    return found.select("doc_id", "n_words", size.alias("n_hit"), "items", "spans")


def _merged(spans):
    """Sorted spans with those that overlap or touch joined."""

    def add(done, span):
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"),
                          last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(last["last"] >= span["first"],
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
                      ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.slice(spans, 1, 0), add)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", window: int = WINDOW,
                      block_bytes: int = _BLOCK_BYTES) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string"))
    for block in _blocks(items, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(phrases_of(block, window))

        def run(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in pieces(batches, text_column):
                _, _, bounds, word, _ = find_phrases(data, offsets, shared.value)
                clean = np.ones(rows.num_rows, bool)
                clean[np.searchsorted(bounds, word, "right") - 1] = False
                yield rows.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
